SELECT * FROM {untrimmed_listings} WHERE price <= {price_quantile}
