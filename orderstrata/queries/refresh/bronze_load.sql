WITH in_cents AS (
    SELECT *, try_cast(amount::VARCHAR AS DECIMAL(10, 2)) AS cents FROM order_feed
)
SELECT order_id, customer_id, order_date, cents AS amount, status, created_at, updated_at
FROM in_cents
WHERE cents IS NOT NULL OR in_cents.amount IS NULL OR isnan(in_cents.amount)
