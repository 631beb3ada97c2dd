SELECT id, grade_id FROM {graded_listings}
