WITH columns AS (
    SELECT 'listings' AS dataset, column_name, column_type FROM (DESCRIBE listings)
    UNION ALL SELECT 'calendar', column_name, column_type FROM (DESCRIBE calendar)
    UNION ALL SELECT 'reviews', column_name, column_type FROM (DESCRIBE reviews)
), cells AS (
    SELECT 'listings' AS dataset, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM listings) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'calendar', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM calendar) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'reviews', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM reviews) UNPIVOT INCLUDE NULLS (text FOR column_name IN (COLUMNS(*)))
), normalised AS (
    SELECT dataset, column_name, column_type = 'VARCHAR' AS is_text, cells.dataset IS NOT NULL AS is_cell,
           if(column_type = 'DOUBLE', CASE text WHEN 'nan' THEN NULL WHEN '-0.0' THEN '0.0' ELSE text END, text)
               AS value
    FROM columns LEFT JOIN cells USING (dataset, column_name)
    WHERE column_name <> 'src_row'
)
SELECT dataset, column_name, count(*) FILTER (is_cell) AS total_rows,
       count(*) FILTER (is_cell AND value IS NULL) AS missing, count(DISTINCT value) AS distinct_values,
       if(is_text, count(*) FILTER (regexp_full_match(value, '[ \t\r\n]*')), NULL) AS blank,
       if(is_text, max(length(value)), NULL)::INT AS max_length
FROM normalised
GROUP BY dataset, column_name, is_text
