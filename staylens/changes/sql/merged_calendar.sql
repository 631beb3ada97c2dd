WITH winners AS {latest_nights}
SELECT *, NULL::TIMESTAMP AS scraped_at FROM {clean_calendar} ANTI JOIN winners USING (listing_id, date)
UNION ALL
SELECT * FROM winners
