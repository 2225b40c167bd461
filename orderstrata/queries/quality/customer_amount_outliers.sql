WITH sales AS (
    SELECT order_id, customer_id, order_date, amount FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL
), usual AS (
    SELECT customer_id, list_sort(list(amount))[(count(*) + 1) // 2] AS median_amount,
           count(*) AS customer_rows
    FROM sales
    GROUP BY customer_id
    HAVING count(*) >= 5
)
SELECT *, if(amount > median_amount, 'high', 'low') AS direction
FROM sales JOIN usual USING (customer_id)
WHERE amount > median_amount * 10 OR amount * 10 < median_amount
