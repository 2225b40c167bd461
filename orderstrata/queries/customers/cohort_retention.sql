WITH sales AS (
    SELECT *,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
), sizes AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM sales GROUP BY ALL
), activity AS (
    SELECT cohort_month, date_diff('month', cohort_month, order_date)::INT AS months_since,
           cohort_size, count(DISTINCT customer_id) AS active_customers,
           sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM sales JOIN sizes USING (cohort_month)
    GROUP BY ALL
)
SELECT *, active_customers / cohort_size AS retention,
       sum(total_amount) OVER (PARTITION BY cohort_month ORDER BY months_since) / cohort_size
           AS value_per_customer
FROM activity
