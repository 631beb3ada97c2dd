SELECT row_number() OVER (ORDER BY avg_monthly_revenue DESC, neighbourhood_name)::INT AS position, *
FROM {neighbourhood_means}
ORDER BY position
LIMIT 5
