WITH durations AS (
    SELECT year(order_date)::INT AS order_year, month(order_date)::INT AS order_month, status,
           (epoch_us(updated_at) - epoch_us(created_at)) // 1000000 AS duration
    FROM orders_raw
    WHERE amount > 0 AND status IN ('completed', 'cancelled') AND updated_at >= created_at
)
SELECT order_year, order_month, status, count(*) AS row_count,
       list_sort(list(duration))[(count(*) * 50 + 99) // 100] AS p50_seconds,
       list_sort(list(duration))[(count(*) * 90 + 99) // 100] AS p90_seconds,
       list_sort(list(duration))[(count(*) * 99 + 99) // 100] AS p99_seconds,
       count(*) FILTER (duration > 86400) AS over_24_hours
FROM durations
GROUP BY order_year, order_month, status
