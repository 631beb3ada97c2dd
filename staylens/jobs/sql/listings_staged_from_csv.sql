-- The names below hide the raw tables from the usual rules. A review from a file without an id
-- column gets an id of its own, so that it is no other review's copy.
WITH listings AS (
    SELECT (file_id, record_no) AS src_row, * EXCLUDE (file_id, record_no) FROM {read_listings_csv}
), calendar AS (
    SELECT * FROM {read_calendar_csv}
), reviews AS (
    SELECT (file_id, record_no) AS src_row, * REPLACE (
        if(file_id IN (SELECT file_id FROM {csv_records} WHERE list_contains(header, 'id')),
           id::VARCHAR, file_id || '/' || record_no) AS id
    )
    FROM {read_reviews_csv}
)
SELECT id, name, host_id, neighbourhood_cleansed, room_type, price, review_scores_rating, occupancy_rate,
       estimated_monthly_revenue, investment_score, investment_category, total_review_count,
       avg_review_rating_from_reviews, reviews_per_month
FROM {enrich_listings}
