WITH fact AS {enrich_listings},
largest AS (
    SELECT neighbourhood_cleansed FROM fact WHERE neighbourhood_cleansed IS NOT NULL
    GROUP BY ALL ORDER BY count(*) DESC, neighbourhood_cleansed LIMIT 1
), probes (probe) AS (
    VALUES ('all'), ('neighbourhood'), ('score'), ('price'), ('occupancy')
), matches AS (
    SELECT *, unnest([
        'all',
        if(neighbourhood_cleansed = (FROM largest), 'neighbourhood', NULL),
        if(investment_score >= 80, 'score', NULL),
        if(price BETWEEN 1500 AND 3000, 'price', NULL),
        if(occupancy_rate >= 70, 'occupancy', NULL)
    ]) AS probe
    FROM fact
)
SELECT probe, count(price) AS listings, coalesce(sum(total_review_count), 0)::BIGINT AS review_sum,
       coalesce(sum(estimated_monthly_revenue), 0) AS revenue_sum
FROM probes LEFT JOIN matches USING (probe)
GROUP BY probe
