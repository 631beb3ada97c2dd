SELECT listing_id, total_review_count FROM {review_stats}
