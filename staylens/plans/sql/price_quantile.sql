SELECT quantile_cont(price, 0.99) AS price_cap FROM {untrimmed_listings}
