WITH active AS (
    SELECT DISTINCT customer_id, date_trunc('month', order_date)::DATE AS month_start,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id)) AS first_month
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), carried AS (
    SELECT customer_id, (month_start + INTERVAL 1 MONTH)::DATE AS month_start, true AS was_active
    FROM active
)
SELECT month_start, count(first_month) AS active_customers,
       count(*) FILTER (first_month = month_start) AS new_customers,
       count(first_month) FILTER (was_active) AS retained_customers,
       count(*) FILTER (first_month < month_start AND was_active IS NULL) AS returning_customers,
       count(*) FILTER (first_month IS NULL) AS lapsed_customers
FROM active FULL JOIN carried USING (customer_id, month_start)
GROUP BY month_start
