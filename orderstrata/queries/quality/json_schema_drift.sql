WITH objects AS (
    SELECT * FROM order_json_lines
    WHERE CASE WHEN json_valid(raw_line) THEN json_type(raw_line) = 'OBJECT' END
), members AS (
    SELECT DISTINCT ON (line_id, member.key) file_name, landed_at, member.key AS field_name,
           CASE WHEN member.type = 'VARCHAR' THEN 'string'
                WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(member.type) END AS json_type
    FROM objects, json_each(raw_line) AS member
)
SELECT field_name, json_type, count(*) AS line_count, count(DISTINCT file_name) AS file_count,
       min(landed_at) AS first_landed_at, max(landed_at) AS last_landed_at,
       field_name IN (
           'order_id', 'customer_id', 'order_date', 'amount', 'status', 'created_at', 'updated_at'
       ) AS is_declared
FROM members
GROUP BY field_name, json_type
