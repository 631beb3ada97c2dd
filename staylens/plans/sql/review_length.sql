SELECT id, review_length FROM {clean_reviews}
