SELECT DISTINCT reviewer_id, reviews_by_reviewer FROM {clean_reviews} WHERE reviewer_id IS NOT NULL
