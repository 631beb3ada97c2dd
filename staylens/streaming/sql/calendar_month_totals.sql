SELECT date_trunc('month', date)::DATE AS month_start, count(*) AS calendar_rows,
       count(DISTINCT listing_id) AS listings, count(*) FILTER (NOT is_available) AS occupied_rows,
       sum(price) AS price_sum
FROM {clean_calendar}
GROUP BY ALL
