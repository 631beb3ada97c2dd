WITH readings AS {upserted_listings}, reported AS {scored_readings}
SELECT * FROM {neighbourhood_performance_rules}
