WITH placed AS (
    SELECT order_id, min(updated_at) AS placed_at, min(updated_at) + INTERVAL 24 HOURS AS due_at
    FROM order_changes
    WHERE op = 'insert'
    GROUP BY order_id
), deadlines AS (
    SELECT *, (
        SELECT min(updated_at) FROM order_changes c
        WHERE c.order_id = placed.order_id AND updated_at >= placed_at
          AND (op = 'delete' OR status IN ('completed', 'cancelled'))
    ) AS closed_at
    FROM placed
)
SELECT * FROM deadlines
WHERE coalesce(closed_at, (SELECT max(updated_at) FROM order_changes)) > due_at
