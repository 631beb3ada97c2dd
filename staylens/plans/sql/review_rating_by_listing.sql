SELECT listing_id, avg_review_rating_from_reviews FROM {review_stats}
