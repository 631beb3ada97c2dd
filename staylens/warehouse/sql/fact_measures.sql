-- The listing fact, with names in place of the two keys whose values are free.
SELECT id AS listing_id, grade_id, estimated_monthly_revenue * 12 AS estimated_annual_revenue,
       neighbourhood_cleansed AS neighbourhood_name,
       l.* EXCLUDE (id, neighbourhood_cleansed, description, investment_category, avg_review_rating_from_reviews)
FROM {enrich_listings} l JOIN {investment_grades} ON investment_score BETWEEN score_min AND score_max
