WITH usable AS (
    SELECT src_row, id, scraped_at, {parsed_price} AS price FROM listing_updates WHERE id IS NOT NULL AND NOT delisted
), accepted AS (
    SELECT * FROM usable
    WHERE price > 0
    QUALIFY (scraped_at > max(scraped_at) OVER (
        PARTITION BY id ORDER BY src_row ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) IS NOT FALSE
)
SELECT *, lag(scraped_at) OVER arrivals AS previous_scraped_at, lag(price) OVER arrivals AS previous_price,
       if(price > previous_price, 'up', 'down') AS direction
FROM accepted
WINDOW arrivals AS (PARTITION BY id ORDER BY src_row)
QUALIFY 5 * abs(price - previous_price) >= previous_price
