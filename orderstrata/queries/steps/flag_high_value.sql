SELECT order_id, amount, coalesce(amount > 500, false) AS is_high_value FROM orders_raw
