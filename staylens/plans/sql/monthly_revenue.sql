SELECT id, estimated_monthly_revenue FROM {scored_listings}
