WITH located AS (SELECT * FROM {scored_listings} WHERE {is_located}),
candidates AS (
    SELECT a.id, b.id AS comparable_id, {metres_apart} AS distance_m,
           b.price AS comparable_price, b.estimated_monthly_revenue AS comparable_revenue
    FROM located a JOIN located b ON a.room_type = b.room_type AND a.id <> b.id
)
SELECT id, row_number() OVER (PARTITION BY id ORDER BY round(distance_m, 3), comparable_id)::INT AS position,
       * EXCLUDE (id)
FROM candidates
WHERE distance_m <= 1000
QUALIFY position <= 5
