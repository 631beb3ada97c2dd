SELECT listing_id,
       count(*) AS calendar_rows,
       count(*) FILTER (available IS DISTINCT FROM 't') AS occupied_rows,
       occupied_rows / calendar_rows * 100 AS occupancy_rate
FROM calendar
WHERE listing_id IS NOT NULL
GROUP BY listing_id
