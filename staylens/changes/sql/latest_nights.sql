SELECT * EXCLUDE (src_row) FROM {clean_calendar_updates}
WHERE listing_id IS NOT NULL AND date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY listing_id, date ORDER BY scraped_at DESC, src_row) = 1
