WITH erased AS (
    SELECT order_id, amount, amount > 0 AND status IS NOT NULL AS is_sale,
           CASE WHEN DATE '2025-07-01' - max(order_date) OVER (PARTITION BY customer_id) > 365
                THEN NULL ELSE customer_id END AS kept_id
    FROM orders_raw
)
SELECT kept_id AS customer_id, count(*) AS bronze_rows, count(*) FILTER (is_sale) AS silver_rows,
       count(order_id) FILTER (is_sale) AS total_orders,
       CAST(coalesce(sum(amount) FILTER (is_sale), 0) AS DECIMAL(20, 2)) AS lifetime_value
FROM erased
GROUP BY kept_id
