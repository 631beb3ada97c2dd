SELECT * FROM {scored_listings} JOIN {investment_grades} ON investment_score BETWEEN score_min AND score_max
