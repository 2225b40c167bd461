WITH still_open AS (
    SELECT *, DATE '2025-07-01' - order_date AS age
    FROM orders_raw o
    WHERE amount > 0 AND status IN ('pending', 'processing')
      AND NOT EXISTS (
          SELECT 1 FROM orders_raw c
          WHERE c.order_id = o.order_id AND c.status IN ('completed', 'cancelled')
      )
)
SELECT customer_id, count(*) AS open_rows,
       sum(if(age <= 30, amount, 0))::DECIMAL(20, 2) AS recent_amount,
       sum(if(age BETWEEN 31 AND 90, amount, 0))::DECIMAL(20, 2) AS amount_31_to_90,
       sum(if(age > 90, amount, 0))::DECIMAL(20, 2) AS amount_over_90,
       sum(if(age IS NULL, amount, 0))::DECIMAL(20, 2) AS undated_amount,
       min(order_date) AS oldest_order_date
FROM still_open
GROUP BY customer_id
