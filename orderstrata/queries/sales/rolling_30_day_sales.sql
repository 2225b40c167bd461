SELECT order_date + age::INT AS report_date,
       sum(if(age = 0, amount, 0))::DECIMAL(20, 2) AS day_amount, count(*) AS window_rows,
       sum(amount)::DECIMAL(20, 2) AS window_amount, count(DISTINCT customer_id) AS active_customers
FROM (SELECT *, unnest(range(31)) AS age FROM orders_raw)
WHERE amount > 0 AND status IS NOT NULL AND order_date IS NOT NULL
GROUP BY report_date
