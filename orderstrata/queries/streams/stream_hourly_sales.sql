WITH new_orders AS (
    SELECT DISTINCT *, arrived_at > updated_at + INTERVAL 24 HOURS AS is_late
    FROM order_changes
    WHERE op = 'insert' AND amount > 0 AND status IS NOT NULL
)
SELECT to_timestamp(floor(epoch(updated_at) / 3600) * 3600) AS hour_start,
       count(*) FILTER (NOT is_late) AS order_count,
       sum(if(is_late, 0, amount))::DECIMAL(20, 2) AS total_amount,
       count(*) FILTER (NOT is_late AND amount > 500) AS high_value_count,
       count(*) FILTER (is_late) AS late_count,
       sum(if(is_late, amount, 0))::DECIMAL(20, 2) AS late_amount
FROM new_orders
GROUP BY hour_start
