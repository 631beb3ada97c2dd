-- Every record of every file as a list of fields, with the file's header, which is record 0.
WITH split AS (
    SELECT file_id, dataset,
           regexp_extract_all(regexp_replace(content, '^\x{FEFF}', '') || E'\r\n', '(?:"[^"]*"|[^"\n])+')
               .list_transform(lambda line: regexp_replace(line, '\r$', ''))
               .list_filter(lambda line: line <> '') AS lines
    FROM extract_files
), numbered AS (
    SELECT file_id, dataset, generate_subscripts(lines, 1) - 1 AS record_no, unnest(lines) AS line FROM split
), parsed AS (
    SELECT file_id, dataset, record_no,
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
               .list_transform(lambda f: if(f LIKE '"%', replace(f[2:-2], '""', '"'), f)) AS fields
    FROM numbered
)
SELECT r.*, h.fields AS header FROM parsed r JOIN parsed h ON h.file_id = r.file_id AND h.record_no = 0
