SELECT * FROM {clean_calendar} JOIN {listing_places} USING (listing_id) WHERE date IS NOT NULL
