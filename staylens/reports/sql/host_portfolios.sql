WITH staged AS {enrich_listings}
SELECT host_id, count(*) AS listings, count(DISTINCT neighbourhood_cleansed) AS neighbourhoods,
       count(*) FILTER (investment_score >= 70) AS high_potential, sum(total_review_count)::BIGINT AS reviews,
       sum(estimated_monthly_revenue) AS monthly_revenue, avg(occupancy_rate) AS avg_occupancy,
       sum(estimated_monthly_revenue) / (SELECT nullif(sum(estimated_monthly_revenue), 0) FROM staged) * 100
           AS revenue_share_percent,
       first(id ORDER BY investment_score DESC, id) FILTER (id IS NOT NULL) AS best_listing_id
FROM staged
WHERE host_id IS NOT NULL
GROUP BY host_id
