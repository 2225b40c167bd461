SELECT status, coalesce(order_date >= DATE '2025-06-01', false) AS is_recent_order,
       amount > 500 AS is_high_value, count(order_id) AS order_count,
       count(DISTINCT customer_id) AS customer_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       sum(amount) / sum(sum(amount)) OVER (PARTITION BY status) AS share_of_status
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY status, is_recent_order, is_high_value
