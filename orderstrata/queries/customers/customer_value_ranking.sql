WITH totals AS (
    SELECT customer_id, sum(amount)::DECIMAL(20, 2) AS lifetime_value,
           sum(sum(amount)) OVER () AS total
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL
    GROUP BY customer_id
)
SELECT customer_id, lifetime_value, row_number() OVER by_value AS value_rank,
       (sum(lifetime_value) OVER by_value)::DECIMAL(20, 2) AS cumulative_value,
       cumulative_value / total AS cumulative_share,
       CASE WHEN cumulative_value - lifetime_value < total * 0.80 THEN 'A'
            WHEN cumulative_value - lifetime_value < total * 0.95 THEN 'B'
            ELSE 'C' END AS value_class
FROM totals
WINDOW by_value AS (ORDER BY lifetime_value DESC, customer_id)
