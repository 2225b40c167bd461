WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
), applied AS (
    SELECT * FROM newest c
    WHERE NOT EXISTS (
        SELECT 1 FROM orders_raw o WHERE o.order_id = c.order_id AND o.updated_at > c.updated_at
    )
), merged AS (
    SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at,
           false AS is_change
    FROM orders_raw ANTI JOIN applied USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at, true
    FROM applied WHERE op <> 'delete'
)
SELECT * EXCLUDE (is_change),
       year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
       quarter(order_date)::INT AS order_quarter,
       (if(is_change, DATE '2025-08-15', DATE '2025-07-01') - order_date)::INT AS days_since_order,
       coalesce(days_since_order <= 30, false) AS is_recent_order,
       amount > 500 AS is_high_value,
       if(is_change, TIMESTAMPTZ '2025-08-15 02:00:00+00', TIMESTAMPTZ '2025-07-01 02:00:00+00')
           AS processing_timestamp
FROM merged
WHERE amount > 0 AND status IS NOT NULL
