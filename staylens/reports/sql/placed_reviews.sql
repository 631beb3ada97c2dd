SELECT * FROM {clean_reviews} JOIN {listing_places} USING (listing_id) WHERE date IS NOT NULL
