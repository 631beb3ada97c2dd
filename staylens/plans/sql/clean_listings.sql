SELECT * REPLACE (
    coalesce(if(isnan(review_scores_rating), NULL, review_scores_rating), 0) AS review_scores_rating,
    coalesce(if(isnan(bedrooms), NULL, bedrooms), 0) AS bedrooms,
    coalesce(if(isnan(bathrooms), NULL, bathrooms), 0) AS bathrooms
)
FROM {untrimmed_listings}
WHERE price <= {price_quantile}
