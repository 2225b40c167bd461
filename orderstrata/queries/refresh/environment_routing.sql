WITH bronze AS (
    SELECT 'dev' AS environment, * FROM orders_raw
    UNION ALL SELECT 'prod', * FROM orders_raw_prior
), silver AS (
    SELECT * FROM bronze WHERE amount > 0 AND status IS NOT NULL
), stored AS (
    SELECT environment, 'orders_raw' AS table_name, amount FROM bronze
    UNION ALL
    SELECT environment, 'orders_curated', amount FROM silver
    UNION ALL
    SELECT environment, 'orders_agg', sum(amount) FROM silver
    GROUP BY environment, year(order_date), month(order_date), status
), declared AS (
    SELECT environment, unnest(['orders_raw', 'orders_curated', 'orders_agg']) AS table_name
    FROM (VALUES ('dev'), ('test'), ('prod')) AS names (environment)
)
SELECT environment, table_name, count(stored.table_name) AS row_count,
       sum(amount)::DECIMAL(20, 2) AS total_amount
FROM declared LEFT JOIN stored USING (environment, table_name)
GROUP BY environment, table_name
