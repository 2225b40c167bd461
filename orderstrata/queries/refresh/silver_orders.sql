SELECT *, year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       quarter(order_date)::INT AS order_quarter,
       (DATE '2025-07-01' - order_date)::INT AS days_since_order,
       coalesce(days_since_order <= 30, false) AS is_recent_order,
       amount > 500 AS is_high_value,
       TIMESTAMPTZ '2025-07-01 02:00:00+00' AS processing_timestamp
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
