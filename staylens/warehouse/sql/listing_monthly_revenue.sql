WITH months AS (
    SELECT listing_id, date_trunc('month', date)::DATE AS month_start, count(*) AS nights,
           count(*) FILTER (NOT is_available) AS occupied_nights,
           sum(if(is_available, 0, coalesce(c.price, l.price))) AS revenue
    FROM {clean_calendar} c JOIN {clean_listings} l ON l.id = c.listing_id
    WHERE date IS NOT NULL
    GROUP BY ALL
)
SELECT *, revenue / nullif(occupied_nights, 0) AS avg_daily_rate,
       sum(revenue) OVER (PARTITION BY listing_id ORDER BY month_start) AS revenue_to_date
FROM months
