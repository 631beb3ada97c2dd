WITH reported AS {scored_listings}
SELECT * FROM {neighbourhood_performance_rules} ORDER BY avg_monthly_revenue DESC, neighbourhood_name
