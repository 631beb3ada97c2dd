SELECT date, count(*) AS count, {parsed_date} AS parsed FROM calendar GROUP BY date
