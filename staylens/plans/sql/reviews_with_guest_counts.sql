SELECT id, reviewer_id, reviews_by_reviewer FROM {clean_reviews}
