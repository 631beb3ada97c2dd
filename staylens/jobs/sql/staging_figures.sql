SELECT 'listings' AS dataset, count(*) AS row_count, count(DISTINCT id) AS listing_count, max(id) AS max_listing_id,
       sum(price) AS price_sum, sum(investment_score)::BIGINT AS score_sum,
       NULL::DATE AS first_date, NULL::DATE AS last_date
FROM {scored_listings}
UNION ALL
SELECT 'calendar', count(*), count(DISTINCT listing_id), max(listing_id), sum(price), NULL, min(date), max(date)
FROM {clean_calendar}
UNION ALL
SELECT 'reviews', count(*), count(DISTINCT listing_id), max(listing_id), NULL, NULL, min(date), max(date)
FROM {clean_reviews}
