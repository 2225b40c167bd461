SELECT 'Valid order status' AS "check", if(count(*) = 0, 'PASS', 'FAIL') AS result,
       'Found ' || count(*) || ' invalid statuses' AS details
FROM orders_raw
WHERE status NOT IN ('pending', 'processing', 'completed', 'cancelled')
