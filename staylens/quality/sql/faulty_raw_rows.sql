WITH known AS (
    SELECT id FROM listings WHERE id IS NOT NULL
), numbered_listings AS (
    SELECT *, src_row > min(src_row) OVER (PARTITION BY id) AS repeated, {parsed_price} AS amount FROM listings
), numbered_reviews AS (
    SELECT *, src_row > min(src_row) OVER (PARTITION BY id) AS repeated FROM reviews
), checked AS (
    SELECT 'listings' AS dataset, src_row, id AS listing_id, unnest([
        if(id IS NULL, 'missing_id', NULL),
        if(repeated, 'repeated_id', NULL),
        if(NOT repeated AND amount IS NULL, 'no_price', NULL),
        if(NOT repeated AND amount > {price_quantile}, 'above_cap', NULL)
    ]) AS reason
    FROM numbered_listings
    UNION ALL
    SELECT 'calendar', NULL, listing_id, unnest([
        if(listing_id IS NULL, 'missing_listing', NULL),
        if(listing_id IS NOT NULL AND listing_id NOT IN (FROM known), 'unknown_listing', NULL),
        if({parsed_date} IS NULL, 'bad_date', NULL),
        if(available IN ('t', 'f'), NULL, 'bad_flag'),
        if(price IS NOT NULL AND {parsed_price} IS NULL, 'bad_price', NULL)
    ])
    FROM calendar
    UNION ALL
    SELECT 'reviews', src_row, listing_id, unnest([
        if(id IS NULL, 'missing_id', NULL),
        if(repeated, 'repeated_id', NULL),
        if(listing_id IS NULL, 'missing_listing', NULL),
        if(listing_id IS NOT NULL AND listing_id NOT IN (FROM known), 'unknown_listing', NULL),
        if({parsed_date} IS NULL, 'bad_date', NULL)
    ])
    FROM numbered_reviews
)
SELECT * FROM checked WHERE reason IS NOT NULL
