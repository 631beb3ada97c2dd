SELECT coalesce(b.grade_name, 'Absent') AS grade_before, coalesce(a.grade_name, 'Absent') AS grade_after,
       count(*) AS listings, sum(b.estimated_monthly_revenue) AS revenue_before,
       sum(a.estimated_monthly_revenue) AS revenue_after
FROM {graded_listings} b FULL JOIN {refreshed_listings} a USING (id)
WHERE id IS NOT NULL
GROUP BY ALL
