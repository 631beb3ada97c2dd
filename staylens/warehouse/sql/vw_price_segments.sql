SELECT {price_segment} AS price_segment,
       count(*) AS total_listings,
       round(avg(occupancy_rate)::DECIMAL(38, 9), 1)::DOUBLE AS avg_occupancy,
       round(avg(investment_score)::DECIMAL(38, 9), 1)::DOUBLE AS avg_score,
       round(avg(estimated_monthly_revenue)::DECIMAL(38, 9), 0)::DOUBLE AS avg_revenue
FROM {scored_listings}
GROUP BY ALL
ORDER BY avg_revenue DESC, price_segment
