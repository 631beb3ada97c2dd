-- The refreshed fact, without the two keys whose values are free.
SELECT id AS listing_id, grade_id, neighbourhood_cleansed AS neighbourhood_name, room_type,
       if(neighbourhood_cleansed IS NULL, NULL,
          neighbourhood_cleansed NOT IN (SELECT neighbourhood_name FROM {neighbourhood_members})) AS new_neighbourhood,
       if(room_type IS NULL, NULL, room_type NOT IN (SELECT room_type FROM {property_type_members})) AS new_room_type,
       price, occupancy_rate, estimated_monthly_revenue * 12 AS estimated_annual_revenue,
       investment_score, total_review_count
FROM {refreshed_listings}
