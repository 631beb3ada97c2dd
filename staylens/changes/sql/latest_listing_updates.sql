SELECT * FROM listing_updates
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY scraped_at DESC, src_row) = 1
