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
), touched AS (
    SELECT date_trunc('month', order_date) AS month, true AS is_touched
    FROM orders_raw SEMI JOIN applied USING (order_id)
    UNION
    SELECT date_trunc('month', order_date), true FROM applied WHERE op <> 'delete'
)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
       count(order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       avg(amount) AS avg_amount,
       if(is_touched, TIMESTAMPTZ '2025-08-15 02:00:00+00', TIMESTAMPTZ '2025-07-01 02:00:00+00')
           AS report_timestamp
FROM merged LEFT JOIN touched ON month IS NOT DISTINCT FROM date_trunc('month', order_date)
WHERE amount > 0 AND status IS NOT NULL
GROUP BY ALL
