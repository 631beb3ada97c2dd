WITH typed AS (
    SELECT *, CASE WHEN date IN (SELECT holiday_date FROM holidays) THEN 'holiday'
                   WHEN isodow(date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM {placed_nights}
), means AS (
    SELECT neighbourhood_name, day_type, count(*) AS nights,
           avg((NOT is_available)::INT) * 100 AS occupancy_rate, avg(price) AS avg_nightly_price
    FROM typed
    GROUP BY ALL
)
SELECT m.*, m.avg_nightly_price / nullif(w.avg_nightly_price, 0) AS price_ratio
FROM means m LEFT JOIN means w ON w.neighbourhood_name = m.neighbourhood_name AND w.day_type = 'weekday'
