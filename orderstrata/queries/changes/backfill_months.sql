WITH stored AS (
    SELECT *, DATE '2025-06-24' AS run_date, TIMESTAMPTZ '2025-06-24 02:00:00+00' AS run_time
    FROM orders_raw_prior
    WHERE order_date IS NULL OR order_date NOT BETWEEN '2025-03-01' AND '2025-05-31'
    UNION ALL
    SELECT *, DATE '2025-07-01', TIMESTAMPTZ '2025-07-01 02:00:00+00'
    FROM orders_raw
    WHERE order_date BETWEEN '2025-03-01' AND '2025-05-31'
)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       count(*) FILTER (amount > 500) AS high_value_rows,
       count(*) FILTER (order_date >= run_date - 30) AS recent_rows,
       run_time AS processing_timestamp
FROM stored
WHERE amount > 0 AND status IS NOT NULL
GROUP BY ALL
