WITH RECURSIVE located AS (SELECT * FROM {scored_listings} WHERE {is_located} AND investment_score >= 70),
near AS (SELECT a.id, b.id AS other FROM located a JOIN located b ON {metres_apart} <= 300),
cores AS (SELECT id FROM near GROUP BY id HAVING count(*) >= 5),
steps AS (SELECT * FROM near WHERE other IN (FROM cores)),
reached (id, origin) AS (
    SELECT id, id FROM cores
    UNION
    SELECT other, origin FROM reached JOIN steps USING (id) WHERE origin < other
), hotspots AS (
    SELECT id AS other, min(origin) AS origin FROM reached GROUP BY id
), assigned AS (
    SELECT id, min(origin) AS hotspot_id FROM near LEFT JOIN hotspots USING (other) GROUP BY id
)
SELECT id, CASE WHEN id IN (FROM cores) THEN 'core' WHEN hotspot_id IS NULL THEN 'isolated' ELSE 'border' END AS role,
       hotspot_id, nullif(count(hotspot_id) OVER (PARTITION BY hotspot_id), 0) AS hotspot_size
FROM assigned
