-- The staged listings after both feeds. The inner names hide the raw tables from the usual rules.
WITH later_listings AS {upserted_listings}, later_calendar AS {merged_calendar}
SELECT * FROM (
    WITH listings AS (SELECT 0 AS src_row, * EXCLUDE (scraped_at, outcome) FROM later_listings),
         calendar AS (SELECT * FROM later_calendar)
    SELECT * FROM {enrich_listings} JOIN {investment_grades} ON investment_score BETWEEN score_min AND score_max
)
