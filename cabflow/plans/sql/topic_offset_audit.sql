-- Redeliveries, gaps and backward clocks per partition.
WITH steps AS (
    SELECT topic, partition_id, msg_offset,
           count(*) AS deliveries,
           coalesce(msg_offset - lag(msg_offset) OVER in_order - 1, 0) AS gap,
           msg_timestamp < lag(msg_timestamp) OVER in_order AS is_backward
    FROM (FROM ride_messages UNION ALL FROM window_stat_messages)
    GROUP BY topic, partition_id, msg_offset, msg_timestamp
    WINDOW in_order AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id,
       min(msg_offset) AS first_offset,
       max(msg_offset) AS last_offset,
       count(*) AS message_count,
       sum(deliveries - 1)::BIGINT AS redelivered_count,
       count(*) FILTER (gap > 0) AS gap_count,
       sum(gap)::BIGINT AS missing_count,
       max(gap) AS longest_gap,
       count(*) FILTER (is_backward) AS backward_count
FROM steps
GROUP BY ALL
