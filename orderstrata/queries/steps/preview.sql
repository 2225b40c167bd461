SELECT * FROM orders_raw ORDER BY ALL DESC NULLS LAST LIMIT 5
