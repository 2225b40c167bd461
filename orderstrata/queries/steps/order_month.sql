SELECT order_id, order_date, month(order_date)::INT AS order_month FROM orders_raw
