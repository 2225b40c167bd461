SELECT * FROM orders_raw_prior
