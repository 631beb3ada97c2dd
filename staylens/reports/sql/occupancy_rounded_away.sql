SELECT listing_id, round(occupancy_rate::DECIMAL(38, 9), 1)::DOUBLE AS occupancy_rate FROM {occupancy_by_listing}
