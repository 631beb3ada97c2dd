-- The records that are loaded. "text" maps each header name to its field; "whole" and "number" keep
-- only the fields that spell such a value.
WITH cells AS (
    SELECT file_id, dataset, record_no, generate_subscripts(header, 1) AS place,
           unnest(header) AS name, unnest(fields) AS field
    FROM {csv_records}
    WHERE record_no > 0 AND len(fields) <= len(header)
      AND file_id IN (SELECT file_id FROM {validate_extract_files} WHERE status = 'ok')
), present AS (
    SELECT *, if(field IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND',
                           '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'),
                 NULL, field) AS value
    FROM cells
    QUALIFY row_number() OVER (PARTITION BY file_id, record_no, name ORDER BY place) = 1
)
SELECT file_id, dataset, record_no,
       map_from_entries(list((name, value))) AS text,
       map_from_entries(list((name, if(regexp_full_match(value, ' *[+-]?\d+ *'), TRY_CAST(value AS BIGINT), NULL))))
           AS whole,
       map_from_entries(list((name, if(
           regexp_full_match(value, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
               AND isfinite(TRY_CAST(value AS DOUBLE)),
           TRY_CAST(value AS DOUBLE), NULL)))) AS number
FROM present
GROUP BY ALL
