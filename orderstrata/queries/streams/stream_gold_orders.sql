WITH newest AS (
    SELECT * FROM order_changes
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY updated_at DESC, change_id DESC) = 1
)
SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
       count(*) AS order_count, sum(amount)::DECIMAL(20, 2) AS total_amount,
       avg(amount) AS avg_amount
FROM newest
WHERE op <> 'delete' AND amount > 0 AND status IS NOT NULL
GROUP BY ALL
