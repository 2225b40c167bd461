WITH stamped AS (
    SELECT *,
           if(DATE '2025-07-01' - order_date <= 30 AND DATE '2025-08-15' - order_date > 30,
              DATE '2025-08-15', DATE '2025-07-01') AS run_date
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL
)
SELECT * EXCLUDE (run_date),
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       quarter(order_date)::INT AS order_quarter,
       (run_date - order_date)::INT AS days_since_order,
       coalesce(run_date - order_date <= 30, false) AS is_recent_order,
       amount > 500 AS is_high_value,
       (run_date + TIME '02:00') AT TIME ZONE 'UTC' AS processing_timestamp
FROM stamped
