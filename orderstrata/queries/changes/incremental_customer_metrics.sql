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
SELECT customer_id, count(order_id) AS total_orders,
       sum(amount)::DECIMAL(20, 2) AS lifetime_value, avg(amount) AS avg_order_value,
       max(order_date) AS last_order_date, min(order_date) AS first_order_date,
       (max(order_date) - min(order_date))::INT AS customer_tenure_days
FROM merged
WHERE amount > 0 AND status IS NOT NULL
GROUP BY customer_id
