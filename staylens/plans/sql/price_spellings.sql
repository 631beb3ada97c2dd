SELECT price, count(*) AS count, {parsed_price} AS parsed FROM calendar GROUP BY price
