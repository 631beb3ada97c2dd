WITH entries AS (
    SELECT *, lower(trim(neighbourhood_name, ' ')) AS plain, count(*) OVER (PARTITION BY plain) AS alike
    FROM neighbourhoods
), by_name AS (
    SELECT id, neighbourhood_cleansed, latitude, longitude, ({is_located}) IS TRUE AS located,
           coalesce(same.neighbourhood_name, spelled.neighbourhood_name) AS entry,
           CASE WHEN same.plain IS NOT NULL THEN 'exact' WHEN spelled.plain IS NOT NULL THEN 'spelling' END AS how
    FROM {clean_listings}
    LEFT JOIN entries same ON same.neighbourhood_name = neighbourhood_cleansed
    LEFT JOIN entries spelled ON spelled.plain = lower(trim(neighbourhood_cleansed, ' ')) AND spelled.alike = 1
    WHERE id IS NOT NULL
), by_position AS (
    SELECT a.id, first(b.entry ORDER BY round({metres_apart}, 3), b.id) AS nearest
    FROM (FROM by_name WHERE located AND how IS NULL AND coalesce(trim(neighbourhood_cleansed, ' '), '') = '') a
    JOIN (FROM by_name WHERE located AND how IS NOT NULL) b ON {metres_apart} <= 1000
    GROUP BY a.id
)
SELECT id, neighbourhood_cleansed, neighbourhood_name, area,
       coalesce(how, if(nearest IS NULL, 'none', 'position')) AS matched_by
FROM by_name
LEFT JOIN by_position USING (id)
LEFT JOIN neighbourhoods ON neighbourhood_name = coalesce(entry, nearest)
