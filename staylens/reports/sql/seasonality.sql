WITH earnings AS (
    SELECT month(date)::INT AS month, is_available, if(is_available, 0, l.price) AS earned
    FROM {clean_calendar} c JOIN {clean_listings} l ON l.id = c.listing_id
    WHERE date IS NOT NULL
)
SELECT month, count(*) AS nights, avg((NOT is_available)::INT) * 100 AS occupancy_rate,
       avg(earned) AS revenue_per_night,
       (avg(earned) / (SELECT nullif(avg(earned), 0) FROM earnings) - 1) * 100 AS uplift_percent
FROM earnings
GROUP BY month
