WITH customers AS (
    SELECT customer_id, (DATE '2025-07-01' - max(order_date))::INT AS recency_days,
           count(order_id) AS total_orders, sum(amount)::DECIMAL(20, 2) AS lifetime_value,
           count(*) OVER () AS n
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL
      AND order_date <= DATE '2025-07-01'
    GROUP BY customer_id
)
SELECT * EXCLUDE (n),
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // n)::INT AS recency_score,
       (1 + 5 * (rank() OVER (ORDER BY total_orders) - 1) // n)::INT AS frequency_score,
       (1 + 5 * (rank() OVER (ORDER BY lifetime_value) - 1) // n)::INT AS monetary_score
FROM customers
