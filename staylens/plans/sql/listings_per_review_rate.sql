SELECT reviews_per_month, count(*) AS count FROM {enrich_listings} GROUP BY ALL
