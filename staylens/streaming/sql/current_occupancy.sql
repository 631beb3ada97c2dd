SELECT listing_id, count(*) AS calendar_rows, count(*) FILTER (NOT is_available) AS occupied_rows,
       occupied_rows / calendar_rows * 100 AS occupancy_rate, max(scraped_at) AS last_scraped_at
FROM {merged_calendar}
WHERE listing_id IS NOT NULL
GROUP BY listing_id
