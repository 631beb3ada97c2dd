SELECT id, if(price = 0, NULL, occupancy_rate * 360 / 365) AS projected_roi_percent FROM {scored_listings}
