SELECT count(*) AS row_count FROM orders_raw
