SELECT id AS listing_id, neighbourhood_cleansed AS neighbourhood_name, room_type,
       {room_category} AS category, grade_name
FROM {graded_listings}
WHERE neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
