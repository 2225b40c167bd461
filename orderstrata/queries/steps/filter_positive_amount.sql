SELECT * FROM orders_raw WHERE amount > 0
