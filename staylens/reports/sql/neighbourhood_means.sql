SELECT neighbourhood_cleansed AS neighbourhood_name,
       round_even(avg(estimated_monthly_revenue) * 100, 0) / 100 AS avg_monthly_revenue,
       round_even(avg(price) * 100, 0) / 100 AS avg_price,
       round_even(avg(occupancy_rate) * 100, 0) / 100 AS avg_occupancy
FROM {scored_listings}
WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY neighbourhood_cleansed
