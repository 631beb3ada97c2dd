SELECT investment_score, count(*) AS count FROM {scored_listings} GROUP BY ALL
