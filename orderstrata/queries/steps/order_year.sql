SELECT order_id, order_date, year(order_date)::INT AS order_year FROM orders_raw
