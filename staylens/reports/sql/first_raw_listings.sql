SELECT * FROM listings ORDER BY src_row LIMIT 5
