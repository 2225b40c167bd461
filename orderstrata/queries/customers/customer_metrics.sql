SELECT customer_id, count(order_id) AS total_orders,
       sum(amount)::DECIMAL(20, 2) AS lifetime_value, avg(amount) AS avg_order_value,
       max(order_date) AS last_order_date, min(order_date) AS first_order_date,
       (max(order_date) - min(order_date))::INT AS customer_tenure_days
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY customer_id
