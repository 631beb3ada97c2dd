SELECT id, count(*) OVER alike AS peers, price, median(price) OVER alike AS median_price,
       (rank() OVER (alike ORDER BY price) - 1) / peers * 100 AS cheaper_percent,
       occupancy_rate, median(occupancy_rate) OVER alike AS median_occupancy,
       rank() OVER (alike ORDER BY investment_score DESC) AS score_rank
FROM {scored_listings}
WHERE id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
WINDOW alike AS (PARTITION BY neighbourhood_cleansed, room_type)
