WITH once AS (
    SELECT change_id, order_id, updated_at, arrived_at, count(*) AS deliveries
    FROM order_changes
    GROUP BY ALL
), judged AS (
    SELECT *, (epoch_us(arrived_at) - epoch_us(updated_at)) / 1e6 AS delay,
           EXISTS (
               SELECT 1 FROM once other
               WHERE other.order_id = once.order_id
                 AND other.updated_at > once.updated_at AND other.arrived_at < once.arrived_at
           ) AS overtaken
    FROM once
)
SELECT make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date, count(*) AS change_count,
       sum(deliveries - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (delay > 3600) AS over_1_hour,
       count(*) FILTER (delay > 86400) AS over_24_hours,
       max(delay) AS max_delay_seconds, count(*) FILTER (overtaken) AS out_of_order
FROM judged
GROUP BY arrival_date
