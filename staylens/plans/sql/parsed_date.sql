-- An expression: the raw text in "date" as a day, or null.
CASE WHEN regexp_full_match(date, '\d{4}-\d{2}-\d{2}') AND date >= '0001' THEN TRY_CAST(date AS DATE) END
