SELECT * FROM listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY src_row) = 1
