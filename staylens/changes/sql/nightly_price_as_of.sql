SELECT listing_id, count(*) AS quotes, count(v.price) AS matched, count(*) FILTER (q.price > v.price) AS above_list,
       avg(q.price / v.price) AS avg_price_ratio
FROM {clean_calendar_updates} q
LEFT JOIN (SELECT * FROM {listing_history} WHERE NOT delisted AND price > 0) v
  ON v.id = q.listing_id
 AND coalesce(valid_from, '-infinity') <= q.scraped_at AND coalesce(valid_to, 'infinity') > q.scraped_at
WHERE listing_id IS NOT NULL AND q.price > 0
GROUP BY listing_id
