SELECT status, count(*) AS bronze_rows, count(*) FILTER (kept) AS silver_rows,
       count(DISTINCT coalesce(strftime(order_date, '%Y-%m'), '')) FILTER (kept) AS gold_rows,
       sum(amount)::DECIMAL(20, 2) AS bronze_amount,
       (sum(amount) FILTER (kept))::DECIMAL(20, 2) AS silver_amount,
       silver_amount AS gold_amount
FROM (SELECT *, amount > 0 AND status IS NOT NULL AS kept FROM orders_raw)
GROUP BY status
