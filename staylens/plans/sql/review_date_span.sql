SELECT count(*) AS reviews, min(date) AS first_review, max(date) AS last_review,
       CASE WHEN count(date) > 0 THEN greatest((max(date) - min(date)) / 30, 1) END AS months_active
FROM {clean_reviews}
