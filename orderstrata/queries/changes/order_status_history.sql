WITH steps AS (
    SELECT *, lead(updated_at) OVER in_order AS next_at,
           coalesce(lag(op) OVER in_order, 'delete') = 'delete'
               OR status IS DISTINCT FROM lag(status) OVER in_order AS opens
    FROM (SELECT DISTINCT * FROM order_changes)
    WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at, change_id)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY order_id ORDER BY updated_at, change_id) AS period
    FROM steps
    WHERE op <> 'delete'
)
SELECT order_id, period::INT AS period_number, status, min(updated_at) AS valid_from,
       CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS valid_to,
       count(*) AS change_count, count(next_at) < count(*) AS is_current
FROM numbered
GROUP BY order_id, period, status
