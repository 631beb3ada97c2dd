WITH returns AS (
    SELECT neighbourhood_cleansed AS neighbourhood_name, estimated_monthly_revenue AS revenue,
           if(price = 0, NULL, revenue * 12 / (price * 365) * 100) AS roi
    FROM {scored_listings}
)
SELECT neighbourhood_name, count(*) AS listings, avg(revenue) AS avg_monthly_revenue, avg(roi) AS avg_roi,
       (avg(revenue) / (SELECT nullif(avg(revenue), 0) FROM returns) - 1) * 100 AS revenue_above_market,
       (avg(roi) / (SELECT nullif(avg(roi), 0) FROM returns) - 1) * 100 AS roi_above_market
FROM returns
WHERE neighbourhood_name IS NOT NULL
GROUP BY neighbourhood_name
