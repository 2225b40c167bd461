SELECT order_id, order_date, quarter(order_date)::INT AS order_quarter FROM orders_raw
