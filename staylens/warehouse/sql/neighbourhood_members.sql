-- The neighbourhood dimension without its keys, whose values are free.
SELECT DISTINCT neighbourhood_cleansed AS neighbourhood_name,
       NULL::VARCHAR AS area, NULL::DECIMAL(3, 2) AS price_multiplier
FROM {clean_listings}
WHERE neighbourhood_cleansed IS NOT NULL
