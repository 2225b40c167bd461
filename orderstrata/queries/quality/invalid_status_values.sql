WITH tidied AS (
    SELECT *,
           trim(translate(status, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                ' ' || chr(9) || chr(10) || chr(13) || chr(160)) AS meant
    FROM orders_raw
    WHERE amount > 0 AND status NOT IN ('pending', 'processing', 'completed', 'cancelled')
)
SELECT status, count(*) AS row_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       min(order_date) AS first_order_date, max(order_date) AS last_order_date,
       CASE WHEN meant IN ('pending', 'processing', 'completed', 'cancelled') THEN meant END
           AS suggested_status
FROM tidied
GROUP BY status, meant
