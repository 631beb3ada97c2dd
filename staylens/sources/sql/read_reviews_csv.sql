SELECT file_id, record_no, whole['id'] AS id, whole['listing_id'] AS listing_id, text['date'] AS date,
       whole['reviewer_id'] AS reviewer_id, text['reviewer_name'] AS reviewer_name, text['comments'] AS comments,
       number['review_scores_rating'] AS review_scores_rating
FROM {accepted_csv_records}
WHERE dataset = 'reviews'
