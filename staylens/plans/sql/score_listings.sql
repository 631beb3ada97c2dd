SELECT id, price, occupancy_rate, estimated_monthly_revenue,
       price_points, occupancy_points, rating_points, availability_points, investment_score
FROM {scored_listings}
