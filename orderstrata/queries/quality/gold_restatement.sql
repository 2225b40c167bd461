WITH old_sums AS (
    SELECT order_id, date_trunc('month', order_date) AS month, sum(amount) AS amount
    FROM orders_raw_prior WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL
), new_sums AS (
    SELECT order_id, date_trunc('month', order_date) AS month, sum(amount) AS amount
    FROM orders_raw WHERE amount > 0 AND status IS NOT NULL GROUP BY ALL
), paired AS (
    SELECT coalesce(o.order_id, n.order_id) AS id, coalesce(o.month, n.month) AS month,
           coalesce(o.amount, 0) AS was, coalesce(n.amount, 0) AS now
    FROM old_sums o FULL JOIN new_sums n
      ON o.order_id IS NOT DISTINCT FROM n.order_id AND o.month IS NOT DISTINCT FROM n.month
), explained AS (
    SELECT *,
           CASE WHEN id IS NULL THEN 'unidentified'
                WHEN NOT EXISTS (SELECT 1 FROM old_sums WHERE order_id = id) THEN 'added'
                WHEN NOT EXISTS (SELECT 1 FROM new_sums WHERE order_id = id) THEN 'removed'
                WHEN was > 0 AND now > 0 THEN 'revalued'
                ELSE 'moved' END AS cause
    FROM paired
)
SELECT year(month)::INT AS order_year, month(month)::INT AS order_month,
       sum(was)::DECIMAL(20, 2) AS old_total,
       sum(if(cause = 'added', now - was, 0))::DECIMAL(20, 2) AS added,
       sum(if(cause = 'removed', now - was, 0))::DECIMAL(20, 2) AS removed,
       sum(if(cause = 'moved', now - was, 0))::DECIMAL(20, 2) AS moved,
       sum(if(cause = 'revalued', now - was, 0))::DECIMAL(20, 2) AS revalued,
       sum(if(cause = 'unidentified', now - was, 0))::DECIMAL(20, 2) AS unidentified,
       sum(now)::DECIMAL(20, 2) AS new_total
FROM explained
GROUP BY ALL
