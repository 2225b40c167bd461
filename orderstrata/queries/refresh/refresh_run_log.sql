WITH inputs AS (
    SELECT 'prod' AS environment, * FROM orders_raw_prior
    UNION ALL SELECT 'dev', * FROM orders_raw
), runs (environment, run_time, is_latest) AS (
    VALUES ('prod', TIMESTAMPTZ '2025-06-24 02:00:00+00', false),
           ('dev', TIMESTAMPTZ '2025-07-01 02:00:00+00', true)
)
SELECT runs.environment, run_time, 'succeeded' AS outcome,
       count(inputs.environment) AS bronze_rows,
       count(*) FILTER (amount > 0 AND status IS NOT NULL) AS silver_rows,
       count(DISTINCT (year(order_date), month(order_date), status))
           FILTER (amount > 0 AND status IS NOT NULL) AS gold_rows,
       is_latest
FROM runs LEFT JOIN inputs ON runs.environment = inputs.environment
GROUP BY ALL
UNION ALL SELECT 'prod', TIMESTAMPTZ '2025-07-01 02:00:00+00', 'failed', NULL, NULL, NULL, true
