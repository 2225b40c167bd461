SELECT to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start, count(*) AS row_count,
       count(*) FILTER (amount < 0) AS negative_amounts,
       count(*) FILTER (status NOT IN ('pending', 'processing', 'completed', 'cancelled'))
           AS invalid_statuses,
       count(*) FILTER (amount IS NULL OR amount <= 0 OR status IS NULL) AS dropped_rows,
       if(negative_amounts + invalid_statuses = 0, 'PASS', 'FAIL') AS result
FROM order_changes
WHERE op <> 'delete'
GROUP BY hour_start
