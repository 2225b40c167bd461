WITH split AS (
    SELECT line_id, regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",]*),){7}') AS is_whole,
           [nullif(if(field ^@ '"', replace(field[2:-2], '""', '"'), field), '')
            FOR field IN regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",]*),', 1)] AS f
    FROM order_csv_lines
    WHERE raw_line <> ''
      AND raw_line <> 'order_id,customer_id,order_date,amount,status,created_at,updated_at'
), texts AS (
    SELECT line_id, is_whole, f[1] AS order_id, f[2] AS customer_id, f[3] AS order_date,
           f[4] AS amount, f[5] AS status, f[6] AS created_at, f[7] AS updated_at
    FROM split
), typed AS (
    SELECT line_id, is_whole, texts AS written,
           CASE WHEN regexp_full_match(order_id, '\d{1,18}') THEN order_id::BIGINT END AS order_id,
           CASE WHEN regexp_full_match(customer_id, '\d{1,18}')
                THEN customer_id::BIGINT END AS customer_id,
           CASE WHEN regexp_full_match(order_date, '\d{4}-\d\d-\d\d') AND order_date >= '0001'
                THEN try_cast(order_date AS DATE) END AS order_date,
           CASE WHEN regexp_full_match(amount, '-?\d{1,8}(\.\d\d?)?')
                THEN amount::DECIMAL(10, 2) END AS amount,
           status,
           CASE WHEN regexp_full_match(created_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                     AND created_at >= '0001'
                THEN try_strptime(created_at || '+00', '%Y-%m-%d %H:%M:%S%z') END AS created_at,
           CASE WHEN regexp_full_match(updated_at, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
                     AND updated_at >= '0001'
                THEN try_strptime(updated_at || '+00', '%Y-%m-%d %H:%M:%S%z') END AS updated_at
    FROM texts
), judged AS (
    SELECT *,
           CASE WHEN NOT is_whole THEN 'malformed'
                WHEN written.order_id IS NOT NULL AND order_id IS NULL THEN 'order_id'
                WHEN written.customer_id IS NOT NULL AND customer_id IS NULL THEN 'customer_id'
                WHEN written.order_date IS NOT NULL AND order_date IS NULL THEN 'order_date'
                WHEN written.amount IS NOT NULL AND amount IS NULL THEN 'amount'
                WHEN written.status IS NOT NULL AND status IS NULL THEN 'status'
                WHEN written.created_at IS NOT NULL AND created_at IS NULL THEN 'created_at'
                WHEN written.updated_at IS NOT NULL AND updated_at IS NULL THEN 'updated_at'
           END AS reject_reason
    FROM typed
)
SELECT * EXCLUDE (is_whole, written) FROM judged WHERE reject_reason IS NULL
UNION ALL BY NAME
SELECT line_id, reject_reason FROM judged WHERE reject_reason IS NOT NULL
