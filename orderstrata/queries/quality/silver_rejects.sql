SELECT *,
       CASE WHEN amount IS NULL THEN 'missing' WHEN amount = 0 THEN 'zero'
            WHEN amount < 0 THEN 'negative' END AS amount_problem,
       status IS NULL AS status_missing
FROM orders_raw
WHERE amount IS NULL OR amount <= 0 OR status IS NULL
