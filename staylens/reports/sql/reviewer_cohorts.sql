WITH dated AS (
    SELECT reviewer_id, date, date_trunc('quarter', min(date) OVER (PARTITION BY reviewer_id))::DATE AS cohort_start
    FROM {clean_reviews}
    WHERE reviewer_id IS NOT NULL AND date IS NOT NULL
), cohorts AS (
    SELECT cohort_start, date_diff('quarter', cohort_start, date)::INT AS quarters_since,
           count(*) AS reviews, count(DISTINCT reviewer_id) AS reviewers
    FROM dated
    GROUP BY ALL
)
SELECT *, reviewers / first(reviewers) OVER (PARTITION BY cohort_start ORDER BY quarters_since) * 100
              AS retention_percent
FROM cohorts
