-- Revenue and score for the rows of "occupied_listings", which the enclosing statement defines.
SELECT *,
       price * (occupancy_rate / 100) * 30 AS estimated_monthly_revenue,
       CASE WHEN price BETWEEN 800 AND 2500 THEN 30 WHEN price >= 500 AND price < 800 THEN 20
            WHEN price > 4000 THEN 5 ELSE 10 END AS price_points,
       CASE WHEN occupancy_rate >= 70 THEN 40 WHEN occupancy_rate >= 50 THEN 30
            WHEN occupancy_rate >= 40 THEN 15 ELSE 5 END AS occupancy_points,
       CASE WHEN review_scores_rating >= 4.8 THEN 20 WHEN review_scores_rating >= 4.5 THEN 15
            WHEN review_scores_rating >= 4.0 THEN 10 ELSE 5 END AS rating_points,
       CASE WHEN availability_365 BETWEEN 100 AND 250 THEN 10
            WHEN availability_365 < 100 THEN 5 ELSE 0 END AS availability_points,
       price_points + occupancy_points + rating_points + availability_points AS investment_score
FROM occupied_listings
