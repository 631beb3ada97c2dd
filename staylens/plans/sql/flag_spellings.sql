SELECT available, count(*) AS count, available IS NOT DISTINCT FROM 't' AS parsed FROM calendar GROUP BY available
