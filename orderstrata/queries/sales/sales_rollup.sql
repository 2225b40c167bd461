WITH sales AS (
    SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           quarter(order_date)::INT AS order_quarter
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL
)
SELECT CASE grouping(order_year, order_quarter, order_month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'total'
       END AS period_level,
       order_year, order_quarter, order_month, count(order_id) AS order_count,
       coalesce(sum(amount), 0)::DECIMAL(20, 2) AS total_amount, avg(amount) AS avg_amount,
       count(*) FILTER (amount > 500) AS high_value_rows,
       count(DISTINCT customer_id) AS customer_count
FROM sales
GROUP BY ROLLUP (order_year, order_quarter, order_month)
HAVING period_level = 'total' OR order_year IS NOT NULL
