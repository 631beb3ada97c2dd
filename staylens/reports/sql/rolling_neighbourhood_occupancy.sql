WITH days AS (
    SELECT neighbourhood_name, date, count(*) AS nights, count(*) FILTER (NOT is_available) AS taken
    FROM {placed_nights}
    GROUP BY ALL
)
SELECT neighbourhood_name, date, nights, taken / nights * 100 AS occupancy_rate,
       sum(taken) OVER last_7 / sum(nights) OVER last_7 * 100 AS occupancy_7d,
       sum(taken) OVER last_30 / sum(nights) OVER last_30 * 100 AS occupancy_30d
FROM days
WINDOW last_7 AS (PARTITION BY neighbourhood_name ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
       last_30 AS (PARTITION BY neighbourhood_name ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
