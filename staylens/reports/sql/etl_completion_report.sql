SELECT (SELECT count(*) FROM listings) AS raw_listings,
       (SELECT count(*) FROM calendar) AS calendar_rows,
       (SELECT count(*) FROM reviews) AS raw_reviews,
       means.listings, span.reviews,
       (SELECT count(DISTINCT listing_id) FROM calendar) AS occupancy_listings,
       means.* EXCLUDE (listings), bands.*, span.* EXCLUDE (reviews)
FROM {market_means} means POSITIONAL JOIN {score_band_counts} bands POSITIONAL JOIN {review_date_span} span
