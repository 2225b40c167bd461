SELECT 'No negative amounts' AS "check", if(count(*) = 0, 'PASS', 'FAIL') AS result,
       'Found ' || count(*) || ' negative amounts' AS details
FROM orders_raw
WHERE amount < 0
