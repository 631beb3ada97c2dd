WITH placed AS (
    SELECT id, neighbourhood_cleansed, price, occupancy_rate, review_scores_rating, investment_score
    FROM {scored_listings}
    WHERE id IS NOT NULL AND neighbourhood_cleansed IS NOT NULL
)
SELECT * FROM placed a
WHERE NOT EXISTS (
    FROM placed b
    WHERE b.neighbourhood_cleansed = a.neighbourhood_cleansed
      AND b.price >= a.price AND b.occupancy_rate >= a.occupancy_rate
      AND b.review_scores_rating >= a.review_scores_rating
      AND (b.price > a.price OR b.occupancy_rate > a.occupancy_rate OR b.review_scores_rating > a.review_scores_rating)
)
