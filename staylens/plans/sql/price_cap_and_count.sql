SELECT count(price) AS prices, {price_quantile} AS price_cap FROM {untrimmed_listings}
