WITH occupied_listings AS (
    SELECT l.*, coalesce(o.occupancy_rate, 0) AS occupancy_rate
    FROM {clean_listings} l LEFT JOIN {occupancy_by_listing} o ON l.id = o.listing_id
)
SELECT * FROM {score_rules}
