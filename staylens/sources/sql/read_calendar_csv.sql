SELECT file_id, record_no, whole['listing_id'] AS listing_id,
       text['date'] AS date, text['available'] AS available, text['price'] AS price
FROM {accepted_csv_records}
WHERE dataset = 'calendar'
