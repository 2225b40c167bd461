SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS row_count,
       sum(if(status = 'pending', amount, 0))::DECIMAL(20, 2) AS pending_amount,
       sum(if(status = 'processing', amount, 0))::DECIMAL(20, 2) AS processing_amount,
       sum(if(status = 'completed', amount, 0))::DECIMAL(20, 2) AS completed_amount,
       sum(if(status = 'cancelled', amount, 0))::DECIMAL(20, 2) AS cancelled_amount,
       sum(if(status IN ('pending', 'processing', 'completed', 'cancelled'), 0, amount))
           ::DECIMAL(20, 2) AS other_amount,
       avg(CASE status WHEN 'cancelled' THEN 1 WHEN 'completed' THEN 0 END) AS cancellation_rate
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
GROUP BY ALL
