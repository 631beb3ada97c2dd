WITH taken AS (
    SELECT DISTINCT listing_id, date FROM {clean_calendar}
    WHERE listing_id IS NOT NULL AND date IS NOT NULL AND NOT is_available
), islands AS (
    SELECT *, date - row_number() OVER (PARTITION BY listing_id ORDER BY date)::INT AS island FROM taken
)
SELECT listing_id, min(date) AS first_night, max(date) AS last_night, count(*)::INT AS nights,
       (min(date) - lag(max(date)) OVER (PARTITION BY listing_id ORDER BY island) - 1)::INT AS nights_since_previous
FROM islands
GROUP BY listing_id, island
