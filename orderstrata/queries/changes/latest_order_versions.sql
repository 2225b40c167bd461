SELECT * EXCLUDE (copies), (sum(copies) OVER same_id)::BIGINT AS row_count,
       count(*) OVER same_id AS version_count
FROM (SELECT *, count(*) AS copies FROM orders_raw WHERE order_id IS NOT NULL GROUP BY ALL)
WINDOW same_id AS (PARTITION BY order_id)
QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS LAST, created_at DESC NULLS LAST, amount DESC NULLS LAST,
             order_date DESC NULLS LAST, customer_id DESC NULLS LAST, status DESC NULLS LAST
) = 1
