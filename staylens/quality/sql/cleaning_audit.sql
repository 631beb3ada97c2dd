WITH firsts AS {untrimmed_listings},
cap AS {price_quantile},
kept AS (SELECT * FROM firsts WHERE price <= (FROM cap)),
kept_reviews AS {first_review_copies}
SELECT (SELECT count(*) FROM listings) AS raw_listings,
       (SELECT count(*) FROM listings) - (SELECT count(*) FROM firsts) AS listing_duplicates,
       (SELECT count(*) FROM firsts WHERE price IS NULL) AS missing_prices,
       (SELECT count(*) FROM firsts WHERE price > (FROM cap)) AS above_cap,
       (FROM cap) AS price_cap,
       (SELECT count(*) FROM kept) AS listings_kept,
       (SELECT count(*) FROM kept WHERE isnan(review_scores_rating) IS NOT FALSE) AS ratings_filled,
       (SELECT count(*) FROM kept WHERE isnan(bedrooms) IS NOT FALSE) AS bedrooms_filled,
       (SELECT count(*) FROM kept WHERE isnan(bathrooms) IS NOT FALSE) AS bathrooms_filled,
       (SELECT count(*) FROM reviews) - (SELECT count(*) FROM kept_reviews) AS review_duplicates,
       (SELECT count(*) FROM kept_reviews) AS reviews_kept,
       (SELECT count(*) FROM kept_reviews WHERE reviewer_name IS NULL) AS names_filled,
       (SELECT count(*) FROM kept_reviews WHERE comments IS NULL) AS comments_filled
