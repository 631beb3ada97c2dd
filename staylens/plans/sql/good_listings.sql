SELECT id, investment_score FROM {scored_listings} WHERE investment_score BETWEEN 60 AND 79
