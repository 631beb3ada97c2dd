SELECT id, review_year, review_month, review_quarter FROM {clean_reviews}
