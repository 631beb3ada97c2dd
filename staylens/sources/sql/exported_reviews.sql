SELECT * REPLACE (
    nullif(date, '') AS date, nullif(reviewer_name, '') AS reviewer_name, nullif(comments, '') AS comments
)
FROM reviews
