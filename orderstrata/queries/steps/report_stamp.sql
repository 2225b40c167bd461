SELECT count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       DATE '2025-07-01' AS report_date, TIMESTAMPTZ '2025-07-01 02:00:00+00' AS report_timestamp
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
