SELECT id, total_review_count, avg_review_rating_from_reviews, reviews_per_month FROM {enrich_listings}
