SELECT id, {price_segment} AS price_segment FROM {clean_listings}
