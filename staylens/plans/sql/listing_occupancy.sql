SELECT id, occupancy_rate FROM {scored_listings}
