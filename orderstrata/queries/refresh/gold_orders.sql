SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
       count(order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       avg(amount) AS avg_amount, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS report_timestamp
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY order_year, order_month, status
