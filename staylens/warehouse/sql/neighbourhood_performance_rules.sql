-- The neighbourhood report for the rows of "reported", which the enclosing statement defines.
SELECT neighbourhood_cleansed AS neighbourhood_name,
       count(id) AS total_listings,
       round(avg(price)::DECIMAL(38, 9), 0)::DOUBLE AS avg_daily_rate,
       round(avg(occupancy_rate)::DECIMAL(38, 9), 1)::DOUBLE AS avg_occupancy,
       round(avg(estimated_monthly_revenue)::DECIMAL(38, 9), 0)::DOUBLE AS avg_monthly_revenue,
       round(avg(investment_score)::DECIMAL(38, 9), 1)::DOUBLE AS avg_investment_score,
       count(*) FILTER (investment_score >= 70) AS high_potential
FROM reported
WHERE neighbourhood_cleansed IS NOT NULL
GROUP BY ALL
