-- The rows of "readings", which the enclosing statement defines, under the first load's cap and occupancy.
WITH occupied_listings AS (
    SELECT r.* REPLACE (
               {parsed_price} AS price,
               coalesce(if(isnan(review_scores_rating), NULL, review_scores_rating), 0) AS review_scores_rating
           ),
           coalesce(occupancy_rate, 0) AS occupancy_rate
    FROM readings r LEFT JOIN {occupancy_by_listing} ON listing_id = id
)
SELECT * FROM {score_rules} WHERE price <= {price_quantile}
