WITH created AS (
    SELECT make_timestamp(epoch_us(created_at))::DATE AS day FROM orders_raw
), calendar AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS created_date
    FROM created
), counted AS (
    SELECT created_date, count(day) AS row_count
    FROM calendar LEFT JOIN created ON day = created_date
    GROUP BY created_date
)
SELECT *,
       (lag(row_count, 7) OVER by_day + lag(row_count, 14) OVER by_day
        + lag(row_count, 21) OVER by_day + lag(row_count, 28) OVER by_day) / 4 AS expected_rows,
       CASE WHEN expected_rows IS NULL THEN 'unknown' WHEN row_count < expected_rows / 2 THEN 'low'
            WHEN row_count > expected_rows * 1.5 THEN 'high' ELSE 'normal' END AS verdict
FROM counted
WINDOW by_day AS (ORDER BY created_date)
