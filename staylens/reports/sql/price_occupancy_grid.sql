SELECT floor(price / 500) * 500 AS price_from, (floor(occupancy_rate / 10) * 10)::INT AS occupancy_from,
       count(*) AS listings
FROM {scored_listings}
GROUP BY ALL
