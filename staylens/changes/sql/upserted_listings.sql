WITH winners AS {latest_listing_updates}
SELECT * EXCLUDE (src_row), NULL::TIMESTAMP AS scraped_at, 'kept' AS outcome
FROM {first_listing_copies} ANTI JOIN winners USING (id)
UNION ALL BY NAME
SELECT * EXCLUDE (src_row, delisted), if(id IN (SELECT id FROM listings), 'updated', 'inserted') AS outcome
FROM winners
WHERE NOT delisted
