SELECT file_id, record_no,
       whole['id'] AS id,
       text['name'] AS name,
       whole['host_id'] AS host_id,
       text['neighbourhood_cleansed'] AS neighbourhood_cleansed,
       text['room_type'] AS room_type,
       number['latitude'] AS latitude,
       number['longitude'] AS longitude,
       TRY_CAST(whole['accommodates'] AS INT) AS accommodates,
       number['bedrooms'] AS bedrooms,
       number['bathrooms'] AS bathrooms,
       text['price'] AS price,
       TRY_CAST(whole['minimum_nights'] AS INT) AS minimum_nights,
       TRY_CAST(whole['maximum_nights'] AS INT) AS maximum_nights,
       TRY_CAST(whole['number_of_reviews'] AS INT) AS number_of_reviews,
       number['review_scores_rating'] AS review_scores_rating,
       TRY_CAST(whole['availability_365'] AS INT) AS availability_365,
       text['description'] AS description
FROM {accepted_csv_records}
WHERE dataset = 'listings'
