WITH counted AS (
    SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month,
           count(*) AS row_count,
           count(*) FILTER (amount < 0) AS negative_amount,
           count(*) FILTER (amount < 10 OR amount > 1000) AS amount_range,
           count(*) FILTER (status NOT IN ('pending', 'processing', 'completed', 'cancelled'))
               AS invalid_status,
           count(*) FILTER (order_date > DATE '2025-07-01') AS future_date,
           count(*) FILTER (order_date <> make_timestamp(epoch_us(created_at))::DATE)
               AS date_mismatch,
           count(*) FILTER (updated_at < created_at) AS updated_early,
           count(*) FILTER (updated_at > created_at + INTERVAL 24 HOURS) AS updated_late,
           count(*) FILTER (
               order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR amount IS NULL
               OR status IS NULL OR created_at IS NULL OR updated_at IS NULL
           ) AS missing_value
    FROM orders_raw
    GROUP BY ALL
)
SELECT order_year, order_month, rule_name, row_count, violations,
       if(violations = 0, 'PASS', 'FAIL') AS result
FROM (
    UNPIVOT counted ON COLUMNS(* EXCLUDE (order_year, order_month, row_count))
    INTO NAME rule_name VALUE violations
)
