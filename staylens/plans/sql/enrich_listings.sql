WITH span AS {review_date_span}
SELECT l.* EXCLUDE (price_points, occupancy_points, rating_points, availability_points),
       CASE WHEN investment_score <= 40 THEN 'Poor' WHEN investment_score <= 60 THEN 'Fair'
            WHEN investment_score <= 80 THEN 'Good' ELSE 'Excellent' END AS investment_category,
       coalesce(r.total_review_count, 0) AS total_review_count,
       r.avg_review_rating_from_reviews,
       CASE WHEN (SELECT reviews FROM span) = 0 THEN 0
            ELSE round_even(coalesce(r.total_review_count, 0) / (SELECT months_active FROM span) * 100, 0) / 100
       END AS reviews_per_month
FROM {scored_listings} l LEFT JOIN {review_stats} r ON l.id = r.listing_id
