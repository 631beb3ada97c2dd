SELECT 'listings' AS dataset, count(*) AS row_count FROM listings
UNION ALL SELECT 'calendar', count(*) FROM calendar
UNION ALL SELECT 'reviews', count(*) FROM reviews
UNION ALL SELECT 'clean_listings', count(*) FROM {clean_listings}
UNION ALL SELECT 'clean_reviews', count(*) FROM {clean_reviews}
UNION ALL SELECT 'occupancy', count(*) FROM {occupancy_by_listing}
