SELECT customer_id, (max(order_date) - min(order_date))::INT AS customer_tenure_days
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY customer_id
