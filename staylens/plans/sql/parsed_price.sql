-- An expression: the raw text in "price" as a finite number, or null.
CASE
    WHEN regexp_full_match(translate(price, '$,', ''), '[\s\v]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v]*')
        AND isfinite(TRY_CAST(regexp_replace(price, '[$,\s\v]', '', 'g') AS DOUBLE))
    THEN TRY_CAST(regexp_replace(price, '[$,\s\v]', '', 'g') AS DOUBLE)
END
