SELECT order_id, customer_id, order_date, amount, count(*) OVER earlier AS prior_rows,
       coalesce(sum(amount) OVER earlier, 0)::DECIMAL(20, 2) AS prior_value,
       coalesce(sum(amount) OVER recent, 0)::DECIMAL(20, 2) AS prior_30_day_value,
       (order_date - max(order_date) OVER earlier)::INT AS days_since_previous,
       (order_date - min(order_date) OVER earlier)::INT AS days_since_first
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
WINDOW earlier AS (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
), recent AS (
    PARTITION BY customer_id ORDER BY order_date
    RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
)
