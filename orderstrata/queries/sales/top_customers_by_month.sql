WITH totals AS (
    SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, customer_id,
           count(order_id) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL AND customer_id IS NOT NULL AND order_date IS NOT NULL
    GROUP BY ALL
)
SELECT order_year, order_month,
       (row_number() OVER (same_month ORDER BY total_amount DESC, customer_id))::INT
           AS customer_rank,
       customer_id, order_count, total_amount,
       total_amount / sum(total_amount) OVER same_month AS share_of_month
FROM totals
WINDOW same_month AS (PARTITION BY order_year, order_month)
QUALIFY customer_rank <= 10
