WITH entries AS (
    SELECT *
    FROM (SELECT DISTINCT * FROM order_changes WHERE op <> 'delete' AND status IS NOT NULL)
    QUALIFY status IS DISTINCT FROM
        lag(status) OVER (PARTITION BY order_id ORDER BY updated_at, change_id)
), moves AS (
    SELECT order_id, lag(status) OVER in_order AS from_status, status AS to_status,
           (epoch_us(updated_at) - epoch_us(lag(updated_at) OVER in_order)) / 1e6 AS wait
    FROM entries
    WINDOW in_order AS (PARTITION BY order_id ORDER BY updated_at, change_id)
)
SELECT from_status, to_status, count(*) AS move_count, count(DISTINCT order_id) AS order_count,
       avg(wait) AS avg_wait_seconds, max(wait) AS max_wait_seconds,
       count(*) / sum(count(*)) OVER (PARTITION BY from_status) AS share_of_moves
FROM moves
WHERE from_status IS NOT NULL
GROUP BY from_status, to_status
