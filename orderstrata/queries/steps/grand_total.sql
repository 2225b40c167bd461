SELECT sum(amount)::DECIMAL(20, 2) AS total_amount
FROM orders_raw
WHERE amount > 0 AND status IS NOT NULL
