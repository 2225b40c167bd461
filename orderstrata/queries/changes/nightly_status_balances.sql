WITH newest AS (
    SELECT * FROM (SELECT *, unnest(range(46)) AS night FROM order_changes)
    WHERE arrived_at <= TIMESTAMPTZ '2025-07-01 02:00:00+00' + to_hours(24 * night)
    QUALIFY row_number() OVER (
        PARTITION BY night, order_id ORDER BY updated_at DESC, change_id DESC
    ) = 1
), applied AS (
    SELECT * FROM newest c
    WHERE NOT EXISTS (
        SELECT 1 FROM orders_raw o WHERE o.order_id = c.order_id AND o.updated_at > c.updated_at
    )
), merged AS (
    SELECT night, order_id, amount, status
    FROM (SELECT *, unnest(range(46)) AS night FROM orders_raw)
    ANTI JOIN applied USING (night, order_id)
    UNION ALL
    SELECT night, order_id, amount, status FROM applied WHERE op <> 'delete'
)
SELECT DATE '2025-07-01' + night::INT AS run_date, status, count(order_id) AS order_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount
FROM merged
WHERE amount > 0 AND status IS NOT NULL
GROUP BY ALL
