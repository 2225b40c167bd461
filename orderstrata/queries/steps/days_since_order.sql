SELECT order_id, order_date, (DATE '2025-07-01' - order_date)::INT AS days_since_order
FROM orders_raw
