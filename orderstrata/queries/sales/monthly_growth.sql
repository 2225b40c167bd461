WITH totals AS (
    SELECT date_trunc('month', order_date) AS month, status, sum(amount) AS total
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT year(t.month)::INT AS order_year, month(t.month)::INT AS order_month, t.status,
       t.total::DECIMAL(20, 2) AS total_amount,
       (sum(t.total) OVER (PARTITION BY t.status, year(t.month) ORDER BY t.month))::DECIMAL(20, 2)
           AS year_to_date_amount,
       (t.total - m.total) / m.total AS month_growth, (t.total - y.total) / y.total AS year_growth
FROM totals t
LEFT JOIN totals m ON m.status = t.status AND m.month = t.month - INTERVAL 1 MONTH
LEFT JOIN totals y ON y.status = t.status AND y.month = t.month - INTERVAL 1 YEAR
