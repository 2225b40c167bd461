WITH bronze (column_position, column_name, column_type) AS (
    VALUES (1, 'order_id', 'bigint'), (2, 'customer_id', 'bigint'), (3, 'order_date', 'date'),
           (4, 'amount', 'decimal(10,2)'), (5, 'status', 'string'),
           (6, 'created_at', 'timestamp'), (7, 'updated_at', 'timestamp')
), silver AS (
    SELECT * FROM bronze
    UNION ALL
    VALUES (8, 'order_year', 'int'), (9, 'order_month', 'int'), (10, 'order_quarter', 'int'),
           (11, 'days_since_order', 'int'), (12, 'is_recent_order', 'boolean'),
           (13, 'is_high_value', 'boolean'), (14, 'processing_timestamp', 'timestamp')
), gold AS (
    VALUES (1, 'order_year', 'int'), (2, 'order_month', 'int'), (3, 'status', 'string'),
           (4, 'order_count', 'bigint'), (5, 'total_amount', 'decimal(20,2)'),
           (6, 'avg_amount', 'double'), (7, 'report_timestamp', 'timestamp')
), declared AS (
    SELECT 'orders_raw' AS table_name, * FROM bronze
    UNION ALL SELECT 'orders_curated', * FROM silver
    UNION ALL SELECT 'orders_agg', * FROM gold
)
SELECT *,
       if(environment = 'dev' AND table_name = 'orders_raw', (SELECT count(*) FROM orders_raw), 0)
           AS row_count
FROM (SELECT unnest(['dev', 'test', 'prod']) AS environment, * FROM declared)
