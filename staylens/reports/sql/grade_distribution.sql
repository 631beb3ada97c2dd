WITH counted AS (
    SELECT g.*, count(investment_score) AS listings
    FROM {investment_grades} g LEFT JOIN {scored_listings} ON investment_score BETWEEN score_min AND score_max
    GROUP BY ALL
)
SELECT *, listings / nullif(sum(listings) OVER (), 0) * 100 AS share_percent FROM counted
