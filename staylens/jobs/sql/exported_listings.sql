SELECT id, nullif(name, '') AS name, nullif(description, '') AS description, host_id,
       nullif(neighbourhood_cleansed, '') AS neighbourhood_cleansed, nullif(room_type, '') AS room_type,
       price, occupancy_rate, investment_score, investment_category, reviews_per_month
FROM {enrich_listings}
