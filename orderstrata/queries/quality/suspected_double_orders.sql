WITH entries AS (
    SELECT customer_id, amount, order_id, min(created_at) AS created_at
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL
      AND order_id IS NOT NULL AND customer_id IS NOT NULL AND created_at IS NOT NULL
    GROUP BY ALL
), linked AS (
    SELECT *, lag(order_id) OVER in_order AS previous_order_id,
           coalesce(created_at <= lag(created_at) OVER in_order + INTERVAL 600 SECONDS, false)
               AS follows
    FROM entries
    WINDOW in_order AS (PARTITION BY customer_id, amount ORDER BY created_at, order_id)
), chained AS (
    SELECT *,
           count(*) FILTER (NOT follows)
               OVER (PARTITION BY customer_id, amount ORDER BY created_at, order_id) AS chain
    FROM linked
)
SELECT customer_id, amount, order_id, created_at, previous_order_id,
       first(order_id) OVER (PARTITION BY customer_id, amount, chain ORDER BY created_at, order_id)
           AS first_order_id
FROM chained
QUALIFY follows
