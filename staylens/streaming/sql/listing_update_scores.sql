WITH readings AS (SELECT * FROM listing_updates WHERE id IS NOT NULL AND NOT delisted)
SELECT r.src_row, id, r.scraped_at, r.price, r.occupancy_rate, r.estimated_monthly_revenue, r.investment_score,
       f.investment_score AS first_load_score,
       r.investment_score >= 80 AND (f.investment_score IS NULL OR f.investment_score < 80) AS new_strong_buy
FROM {scored_readings} r LEFT JOIN {scored_listings} f USING (id)
