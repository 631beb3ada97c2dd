SELECT neighbourhood_name, format('R{:,}', round_even(avg_monthly_revenue, 0)::HUGEINT) AS revenue,
       format('{}%', round_even(avg_occupancy, 0)::INT) AS occupancy
FROM {neighbourhood_means}
