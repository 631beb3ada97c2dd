WITH RECURSIVE kept AS {clean_listings},
located AS (SELECT * FROM kept WHERE {is_located}),
links AS (
    SELECT a.id, b.id AS other
    FROM located a JOIN located b USING (host_id, room_type, accommodates)
    WHERE {metres_apart} <= 50
), reached (id, origin) AS (
    SELECT id, id FROM kept WHERE id IS NOT NULL
    UNION
    SELECT other, origin FROM reached JOIN links USING (id) WHERE origin < other
)
SELECT id, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size FROM reached GROUP BY id
