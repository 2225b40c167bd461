SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
       count(*) AS row_count, count(order_id) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount, max(updated_at) AS last_updated_at
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY ALL
