SELECT listing_id AS id, estimated_annual_revenue FROM {fact_measures}
