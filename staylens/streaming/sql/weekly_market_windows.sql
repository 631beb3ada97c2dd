WITH windowed AS (
    SELECT *, scraped_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start
    FROM {clean_calendar_updates} JOIN {listing_places} USING (listing_id)
)
SELECT neighbourhood_name, window_start, count(*) AS readings,
       avg((NOT is_available)::INT) * 100 AS occupancy_rate, avg(price) AS avg_nightly_price
FROM windowed
GROUP BY ALL
