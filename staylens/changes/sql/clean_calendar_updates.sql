SELECT src_row, listing_id, {parsed_date} AS date, available, {parsed_price} AS price,
       available IS NOT DISTINCT FROM 't' AS is_available, scraped_at
FROM calendar_updates
