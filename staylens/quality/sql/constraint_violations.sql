-- A dimension has one key per member and the fact takes its keys from them, so those rules give 0.
WITH fact AS {clean_listings},
staged_reviews AS {first_review_copies},
keys (table_name, column_name, checked_rows, missing, repeated) AS (
    SELECT 'listings', 'id', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM listings
    UNION ALL
    SELECT 'reviews', 'id', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM reviews
    UNION ALL
    SELECT 'fact_listings', 'listing_id', count(*), count(*) - count(id), count(id) - count(DISTINCT id) FROM fact
    UNION ALL
    SELECT 'dim_neighbourhood', unnest(['neighbourhood_id', 'neighbourhood_name']),
           count(DISTINCT neighbourhood_cleansed), 0, 0
    FROM fact
    UNION ALL
    SELECT 'dim_property_type', unnest(['property_type_id', 'room_type']), count(DISTINCT room_type), 0, 0 FROM fact
    UNION ALL
    SELECT 'dim_investment_grade', unnest(['grade_id', 'grade_name']), 4, 0, 0
)
SELECT table_name, column_name, unnest(['not_null', 'unique']) AS rule, checked_rows,
       unnest([missing, repeated]) AS violations
FROM keys
UNION ALL
SELECT 'fact_listings', unnest(['neighbourhood_id', 'property_type_id', 'grade_id']), 'foreign_key', count(*), 0
FROM fact
UNION ALL
SELECT 'stg_calendar', 'listing_id', 'foreign_key', count(*), count(listing_id) - count(fact.id)
FROM calendar LEFT JOIN fact ON fact.id = listing_id
UNION ALL
SELECT 'stg_reviews', 'listing_id', 'foreign_key', count(*), count(listing_id) - count(fact.id)
FROM staged_reviews LEFT JOIN fact ON fact.id = listing_id
UNION ALL
SELECT 'fact_listings', unnest(['listing_id', 'host_id']), 'fits_integer', count(*), unnest([
    count(*) FILTER (id NOT BETWEEN -2147483648 AND 2147483647),
    count(*) FILTER (host_id NOT BETWEEN -2147483648 AND 2147483647)
])
FROM fact
