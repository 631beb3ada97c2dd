WITH nights AS (
    SELECT listing_id, date, count(*) AS copies, bool_and(is_available) AS all_free, bool_or(is_available) AS any_free,
           date - lag(date) OVER (PARTITION BY listing_id ORDER BY date) - 1 AS gap
    FROM {clean_calendar}
    WHERE date IS NOT NULL
    GROUP BY listing_id, date
)
SELECT id, count(date) AS nights, min(date) AS first_night, max(date) AS last_night,
       coalesce(max(date) - min(date) + 1 - count(date), 0) AS missing_nights,
       coalesce(max(gap), 0) AS longest_gap, coalesce(sum(copies - 1), 0)::BIGINT AS surplus_rows,
       count(*) FILTER (any_free AND NOT all_free) AS conflicting_nights, count(*) FILTER (all_free) AS free_nights,
       availability_365 - free_nights AS availability_gap
FROM {clean_listings} LEFT JOIN nights ON listing_id = id
WHERE id IS NOT NULL
GROUP BY id, availability_365
