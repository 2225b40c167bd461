WITH both_sides AS (
    SELECT *, true AS in_silver FROM orders_raw UNION ALL SELECT *, false FROM orders_raw_prior
)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
       count(order_id) FILTER (in_silver) AS silver_orders,
       count(order_id) FILTER (NOT in_silver) AS gold_orders,
       sum(if(in_silver, amount, 0))::DECIMAL(20, 2) AS silver_amount,
       sum(if(in_silver, 0, amount))::DECIMAL(20, 2) AS gold_amount,
       (silver_amount - gold_amount)::DECIMAL(20, 2) AS difference,
       if(abs(difference) < 0.01, 'PASS', 'FAIL') AS result
FROM both_sides
WHERE amount > 0 AND status IS NOT NULL
GROUP BY order_year, order_month, status
