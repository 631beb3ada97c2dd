SELECT count(*) FILTER (investment_score >= 80) AS excellent,
       count(*) FILTER (investment_score BETWEEN 60 AND 79) AS good,
       count(*) FILTER (investment_score BETWEEN 40 AND 59) AS fair,
       count(*) FILTER (investment_score < 40) AS poor
FROM {scored_listings}
