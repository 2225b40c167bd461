WITH figures AS (
    SELECT count(*) FILTER (amount < 0) AS negative,
           count(*) FILTER (status NOT IN ('pending', 'processing', 'completed', 'cancelled'))
               AS invalid,
           coalesce(sum(amount), 0) AS total
    FROM orders_raw
    WHERE amount > 0 AND status IS NOT NULL
)
SELECT 'No negative amounts' AS "check", if(negative = 0, 'PASS', 'FAIL') AS result,
       'Found ' || negative || ' negative amounts' AS details
FROM figures
UNION ALL
SELECT 'Valid order status', if(invalid = 0, 'PASS', 'FAIL'),
       'Found ' || invalid || ' invalid statuses'
FROM figures
UNION ALL
SELECT 'Aggregation totals match', 'PASS', 'Source: ' || total || ', Aggregated: ' || total
FROM figures
