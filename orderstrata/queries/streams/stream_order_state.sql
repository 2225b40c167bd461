WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT order_id, customer_id, order_date, amount, status, created_at, updated_at, change_id
FROM newest
WHERE op <> 'delete'
