SELECT * EXCLUDE (src_row) REPLACE ({parsed_price} AS price) FROM {first_listing_copies}
