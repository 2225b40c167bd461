WITH counted (column_name, copies, place, spelled) AS (
    SELECT 'order_id', count(*), rank() OVER (ORDER BY order_id), order_id::VARCHAR
    FROM orders_raw GROUP BY order_id
    UNION ALL
    SELECT 'customer_id', count(*), rank() OVER (ORDER BY customer_id), customer_id::VARCHAR
    FROM orders_raw GROUP BY customer_id
    UNION ALL
    SELECT 'order_date', count(*), rank() OVER (ORDER BY order_date), order_date::VARCHAR
    FROM orders_raw GROUP BY order_date
    UNION ALL
    SELECT 'amount', count(*), rank() OVER (ORDER BY amount), amount::VARCHAR
    FROM orders_raw GROUP BY amount
    UNION ALL
    SELECT 'status', count(*), rank() OVER (ORDER BY status), status::VARCHAR
    FROM orders_raw GROUP BY status
    UNION ALL
    SELECT 'created_at', count(*), rank() OVER (ORDER BY created_at),
           strftime(make_timestamp(epoch_us(created_at)), '%Y-%m-%d %H:%M:%S.%f')
    FROM orders_raw GROUP BY created_at
    UNION ALL
    SELECT 'updated_at', count(*), rank() OVER (ORDER BY updated_at),
           strftime(make_timestamp(epoch_us(updated_at)), '%Y-%m-%d %H:%M:%S.%f')
    FROM orders_raw GROUP BY updated_at
), declared AS (
    SELECT column_name FROM (DESCRIBE orders_raw)
)
SELECT column_name, coalesce(sum(copies), 0)::BIGINT AS row_count,
       coalesce(sum(copies) FILTER (spelled IS NULL), 0)::BIGINT AS null_count,
       count(spelled) AS distinct_count,
       any_value(spelled ORDER BY place) AS min_value,
       any_value(spelled ORDER BY place DESC) AS max_value,
       any_value(spelled ORDER BY copies DESC, place) AS top_value,
       coalesce(max(copies) FILTER (spelled IS NOT NULL), 0) AS top_count
FROM declared LEFT JOIN counted USING (column_name)
GROUP BY column_name
