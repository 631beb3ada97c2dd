WITH required (dataset, names) AS (
    VALUES ('listings', ['id', 'name', 'host_id', 'neighbourhood_cleansed', 'room_type', 'latitude', 'longitude',
                         'accommodates', 'bedrooms', 'bathrooms', 'price', 'minimum_nights', 'maximum_nights',
                         'number_of_reviews', 'review_scores_rating', 'availability_365']),
           ('calendar', ['listing_id', 'available']),
           ('reviews', ['listing_id', 'date'])
), counted AS (
    SELECT file_id, header, count(*) - 1 AS total,
           count(*) FILTER (len(fields) > len(header)) AS longer,
           count(*) FILTER (len(fields) < len(header)) AS shorter
    FROM {csv_records}
    GROUP BY ALL
), compared AS (
    SELECT *, list_sort(list_filter(names, lambda name: NOT list_contains(header, name))) AS absent
    FROM extract_files LEFT JOIN required USING (dataset) LEFT JOIN counted USING (file_id)
)
SELECT file_id,
       CASE WHEN names IS NULL THEN 'unknown_dataset' WHEN header IS NULL THEN 'empty'
            WHEN len(absent) > 0 THEN 'missing_columns' ELSE 'ok' END AS status,
       if(status = 'missing_columns', array_to_string(absent, ','), NULL) AS missing_names,
       if(status = 'ok', total, NULL) AS records,
       if(status = 'ok', longer, NULL) AS surplus_records,
       if(status = 'ok', shorter, NULL) AS short_records
FROM compared
