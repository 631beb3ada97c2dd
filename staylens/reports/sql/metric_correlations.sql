WITH metrics (metric) AS (
    VALUES ('accommodates'), ('availability_365'), ('estimated_monthly_revenue'), ('investment_score'),
           ('occupancy_rate'), ('price'), ('review_scores_rating'), ('total_review_count')
), measures AS (
    SELECT id, accommodates::DOUBLE AS accommodates, availability_365::DOUBLE AS availability_365,
           estimated_monthly_revenue, investment_score::DOUBLE AS investment_score, occupancy_rate, price,
           review_scores_rating, total_review_count::DOUBLE AS total_review_count
    FROM {enrich_listings}
), cells AS (
    SELECT * FROM measures UNPIVOT (value FOR metric IN (COLUMNS(* EXCLUDE (id)))) WHERE isfinite(value)
), measured AS (
    SELECT a.metric AS metric_a, b.metric AS metric_b, count(*) AS n,
           if(min(a.value) < max(a.value) AND min(b.value) < max(b.value), corr(a.value, b.value), NULL) AS correlation
    FROM cells a JOIN cells b ON a.id IS NOT DISTINCT FROM b.id AND a.metric < b.metric
    GROUP BY a.metric, b.metric
)
SELECT a.metric AS metric_a, b.metric AS metric_b, coalesce(n, 0) AS listings, correlation
FROM metrics a JOIN metrics b ON a.metric < b.metric
LEFT JOIN measured m ON m.metric_a = a.metric AND m.metric_b = b.metric
