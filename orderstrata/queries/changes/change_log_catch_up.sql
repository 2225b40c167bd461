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
), silver AS (
    SELECT * FROM merged WHERE amount > 0 AND status IS NOT NULL
), gold AS (
    SELECT sum(amount) AS amount FROM silver GROUP BY year(order_date), month(order_date), status
), layers AS (
    SELECT 'orders_raw' AS name, count(*) AS row_count, sum(amount) AS total FROM merged
    UNION ALL SELECT 'orders_curated', count(*), sum(amount) FROM silver
    UNION ALL SELECT 'orders_agg', count(*), sum(amount) FROM gold
), checks AS (
    SELECT 'No negative amounts' AS name, count(*) AS found, count(*) = 0 AS passed
    FROM silver WHERE amount < 0
    UNION ALL
    SELECT 'Valid order status', count(*), count(*) = 0
    FROM silver WHERE status NOT IN ('pending', 'processing', 'completed', 'cancelled')
    UNION ALL
    SELECT 'Aggregation totals match', NULL, coalesce(max(total) - min(total), 0) < 0.01
    FROM layers WHERE name <> 'orders_raw'
)
SELECT name, row_count, coalesce(total, 0)::DECIMAL(20, 2) AS total_amount, NULL AS result
FROM layers
UNION ALL
SELECT name, found, NULL, if(passed, 'PASS', 'FAIL') FROM checks
