SELECT id AS listing_id, neighbourhood_cleansed AS neighbourhood_name
FROM {clean_listings}
WHERE id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
