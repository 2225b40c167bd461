WITH sales AS (
    SELECT amount, true AS is_new FROM orders_raw WHERE amount > 0 AND status IS NOT NULL
    UNION ALL
    SELECT amount, false FROM orders_raw_prior WHERE amount > 0 AND status IS NOT NULL
), totals AS (
    SELECT coalesce(sum(amount) FILTER (is_new), 0) AS silver,
           coalesce(sum(amount) FILTER (NOT is_new), 0) AS gold
    FROM sales
)
SELECT 'Aggregation totals match' AS "check", if(silver = gold, 'PASS', 'FAIL') AS result,
       'Source: ' || silver || ', Aggregated: ' || gold AS details
FROM totals
