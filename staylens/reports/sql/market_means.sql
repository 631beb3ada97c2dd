SELECT count(*) AS listings, avg(price) AS avg_price, avg(occupancy_rate) AS avg_occupancy,
       avg(estimated_monthly_revenue) AS avg_monthly_revenue, avg(investment_score) AS avg_score,
       avg(total_review_count) AS avg_review_count
FROM {enrich_listings}
