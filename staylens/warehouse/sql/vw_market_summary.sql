SELECT unnest(['Total Listings', 'Avg Price', 'Avg Occupancy', 'Avg Investment Score', 'High Potential']) AS metric,
       unnest([
           count(*)::VARCHAR,
           round(avg(price)::DECIMAL(38, 9), 0)::VARCHAR,
           round(avg(occupancy_rate)::DECIMAL(38, 9), 1)::VARCHAR || '%',
           round(avg(investment_score)::DECIMAL(38, 9), 1)::VARCHAR,
           (count(*) FILTER (investment_score >= 70))::VARCHAR
       ]) AS value
FROM {scored_listings}
