WITH labelled AS (
    SELECT l.*, neighbourhood_cleansed AS neighbourhood_name, area,
           {room_category} AS category, {price_segment} AS price_segment
    FROM {scored_listings} l LEFT JOIN neighbourhoods n ON n.neighbourhood_name = l.neighbourhood_cleansed
)
SELECT CASE grouping(area, neighbourhood_name) WHEN 0 THEN 'neighbourhood' WHEN 1 THEN 'area' ELSE 'market' END
           AS place_level,
       grouping(category) = 0 AS by_category, grouping(price_segment) = 0 AS by_segment,
       area, neighbourhood_name, category, price_segment,
       count(*) AS listings, count(DISTINCT host_id) AS hosts,
       count(*) FILTER (investment_score >= 70) AS high_potential,
       avg(price) AS avg_price, avg(occupancy_rate) AS avg_occupancy,
       avg(estimated_monthly_revenue) AS avg_monthly_revenue
FROM labelled
GROUP BY ROLLUP (area, neighbourhood_name), CUBE (category, price_segment)
HAVING count(*) > 0
