SELECT *,
       length(comments)::INT AS review_length,
       year(date)::INT AS review_year,
       month(date)::INT AS review_month,
       quarter(date)::INT AS review_quarter,
       nullif(count(reviewer_id) OVER (PARTITION BY reviewer_id), 0) AS reviews_by_reviewer
FROM (
    SELECT id, listing_id, {parsed_date} AS date, reviewer_id,
           coalesce(reviewer_name, 'Anonymous') AS reviewer_name,
           coalesce(comments, 'No comment provided') AS comments,
           if(isnan(review_scores_rating), NULL, review_scores_rating) AS review_scores_rating
    FROM {first_review_copies}
)
