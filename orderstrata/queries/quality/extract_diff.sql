WITH both_sides AS (
    SELECT false AS is_new, * FROM orders_raw_prior UNION ALL SELECT true, * FROM orders_raw
), value_sets AS (
    SELECT is_new, order_id, count(*) AS row_count,
           list_sort(
               list(DISTINCT (customer_id, order_date, amount, status, created_at, updated_at))
           ) AS versions,
           list_sort(list(DISTINCT COLUMNS(* EXCLUDE (is_new, order_id))))
    FROM both_sides
    WHERE order_id IS NOT NULL
    GROUP BY is_new, order_id
)
SELECT order_id,
       CASE WHEN o.row_count IS NULL THEN 'added' WHEN n.row_count IS NULL THEN 'removed'
            ELSE 'changed' END AS change_type,
       coalesce(o.row_count, 0) AS old_rows, coalesce(n.row_count, 0) AS new_rows,
       CASE WHEN change_type = 'changed' THEN concat_ws(
           ',',
           if(o.customer_id IS DISTINCT FROM n.customer_id, 'customer_id', NULL),
           if(o.order_date IS DISTINCT FROM n.order_date, 'order_date', NULL),
           if(o.amount IS DISTINCT FROM n.amount, 'amount', NULL),
           if(o.status IS DISTINCT FROM n.status, 'status', NULL),
           if(o.created_at IS DISTINCT FROM n.created_at, 'created_at', NULL),
           if(o.updated_at IS DISTINCT FROM n.updated_at, 'updated_at', NULL)
       ) END AS changed_columns
FROM (SELECT * FROM value_sets WHERE NOT is_new) o
FULL JOIN (SELECT * FROM value_sets WHERE is_new) n USING (order_id)
WHERE o.versions IS DISTINCT FROM n.versions
