WITH quarters AS (
    SELECT neighbourhood_name, review_year, review_quarter, count(*) AS reviews,
           count(DISTINCT reviewer_id) AS reviewers, avg(review_length) AS avg_length,
           avg(review_scores_rating) AS avg_rating
    FROM {placed_reviews}
    GROUP BY ALL
)
SELECT q.*, coalesce(ago.reviews, 0) AS year_ago_reviews, q.reviews / ago.reviews AS growth_ratio
FROM quarters q LEFT JOIN quarters ago
  ON ago.neighbourhood_name = q.neighbourhood_name AND ago.review_quarter = q.review_quarter
 AND ago.review_year = q.review_year - 1
