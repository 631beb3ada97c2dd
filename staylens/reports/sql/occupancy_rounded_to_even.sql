SELECT listing_id, round_even(occupancy_rate * 10, 0) / 10 AS occupancy_rate FROM {occupancy_by_listing}
