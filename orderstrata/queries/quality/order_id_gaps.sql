SELECT order_id + 1 AS first_missing, next_id - 1 AS last_missing,
       next_id - order_id - 1 AS missing_count
FROM (SELECT order_id, lead(order_id) OVER (ORDER BY order_id) AS next_id FROM orders_raw)
WHERE next_id - order_id > 1
