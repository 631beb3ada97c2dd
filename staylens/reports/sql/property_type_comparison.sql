WITH means AS (
    SELECT {room_category} AS category, count(*) AS listings, avg(estimated_monthly_revenue) AS avg_monthly_revenue
    FROM {scored_listings}
    WHERE room_type IS NOT NULL
    GROUP BY ALL
)
SELECT *, avg_monthly_revenue / (SELECT nullif(avg_monthly_revenue, 0) FROM means WHERE category = 'Private Room')
              AS ratio_to_private_room
FROM means
