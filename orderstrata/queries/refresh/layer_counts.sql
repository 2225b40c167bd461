WITH silver AS (
    SELECT * FROM orders_raw WHERE amount > 0 AND status IS NOT NULL
), gold AS (
    SELECT DISTINCT year(order_date), month(order_date), status FROM silver
)
SELECT 'orders_raw' AS table_name, count(*) AS row_count FROM orders_raw
UNION ALL SELECT 'orders_curated', count(*) FROM silver
UNION ALL SELECT 'orders_agg', count(*) FROM gold
