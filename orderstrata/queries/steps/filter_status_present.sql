SELECT * FROM orders_raw WHERE status IS NOT NULL
