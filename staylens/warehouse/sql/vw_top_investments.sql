SELECT id AS listing_id, name, neighbourhood_cleansed AS neighbourhood_name, room_type, price, occupancy_rate,
       review_scores_rating, investment_score, grade_name, recommendation, estimated_monthly_revenue,
       round(if(price = 0, NULL, estimated_monthly_revenue * 12 / (price * 365) * 100)::DECIMAL(38, 9), 1)::DOUBLE
           AS projected_roi_percent
FROM {graded_listings}
WHERE investment_score >= 60 AND neighbourhood_cleansed IS NOT NULL AND room_type IS NOT NULL
ORDER BY investment_score DESC, listing_id NULLS FIRST
