SELECT count(*) AS total_properties, avg(price) AS avg_daily_rate, avg(occupancy_rate) AS avg_occupancy,
       count(*) FILTER (investment_score >= 70) AS high_potential,
       avg(investment_score) AS avg_score, avg(investment_score) - 70 AS gap_to_target
FROM {scored_listings}
