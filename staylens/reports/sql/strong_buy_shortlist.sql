SELECT id, neighbourhood_cleansed, investment_score, estimated_monthly_revenue,
       rank() OVER (ORDER BY investment_score DESC) AS market_rank,
       if(neighbourhood_cleansed IS NULL, NULL,
          rank() OVER (PARTITION BY neighbourhood_cleansed ORDER BY investment_score DESC)) AS neighbourhood_rank
FROM {scored_listings}
QUALIFY 100 * (market_rank - 1) < 15 * count(*) OVER ()
