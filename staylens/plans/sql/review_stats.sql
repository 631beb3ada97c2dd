SELECT listing_id, count(*) AS total_review_count, avg(review_scores_rating) AS avg_review_rating_from_reviews,
       min(date) AS first_review, max(date) AS last_review
FROM {clean_reviews}
WHERE listing_id IS NOT NULL
GROUP BY listing_id
