SELECT CASE WHEN price < 1500 THEN 'below' WHEN price <= 3000 THEN 'inside' ELSE 'above' END AS band,
       count(*) AS listings, avg(occupancy_rate) AS avg_occupancy,
       count(*) FILTER (occupancy_rate >= 70) AS well_occupied
FROM {scored_listings}
GROUP BY ALL
