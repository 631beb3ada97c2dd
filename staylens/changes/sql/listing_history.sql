WITH readings AS (
    SELECT id, NULL::TIMESTAMP AS scraped_at, {parsed_price} AS price, host_id, room_type, neighbourhood_cleansed,
           false AS delisted
    FROM {first_listing_copies}
    UNION ALL
    SELECT id, scraped_at, {parsed_price}, host_id, room_type, neighbourhood_cleansed, delisted
    FROM listing_updates
    QUALIFY row_number() OVER (PARTITION BY id, scraped_at ORDER BY src_row) = 1
), versions AS (
    SELECT * FROM readings
    WHERE id IS NOT NULL
    QUALIFY (price, host_id, room_type, neighbourhood_cleansed, delisted) IS DISTINCT FROM
        lag((price, host_id, room_type, neighbourhood_cleansed, delisted))
            OVER (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
)
SELECT id, (row_number() OVER in_time)::INT AS version_no, scraped_at AS valid_from,
       lead(scraped_at) OVER in_time AS valid_to, * EXCLUDE (id, scraped_at)
FROM versions
WINDOW in_time AS (PARTITION BY id ORDER BY scraped_at NULLS FIRST)
