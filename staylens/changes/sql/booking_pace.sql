WITH readings AS (
    SELECT * FROM {clean_calendar_updates}
    WHERE listing_id IS NOT NULL AND date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY listing_id, date, scraped_at ORDER BY src_row) = 1
), paired AS (
    SELECT *, lag(is_available) OVER night AS was_available, lag(price) OVER night AS earlier_price
    FROM readings
    WINDOW night AS (PARTITION BY listing_id, date ORDER BY scraped_at)
)
SELECT date_trunc('month', date)::DATE AS stay_month, floor((date - scraped_at::DATE) / 7)::INT AS lead_weeks,
       count(*) AS pairs, count(*) FILTER (was_available AND NOT is_available) AS booked,
       count(*) FILTER (is_available AND NOT was_available) AS released,
       coalesce(sum(earlier_price) FILTER (was_available AND NOT is_available), 0) AS booked_value
FROM paired
WHERE was_available IS NOT NULL
GROUP BY ALL
