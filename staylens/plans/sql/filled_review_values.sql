SELECT src_row, coalesce(reviewer_name, 'Anonymous') AS reviewer_name,
       coalesce(comments, 'No comment provided') AS comments
FROM reviews
