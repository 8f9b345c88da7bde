-- Unread messages per reader group and partition.
WITH present AS (
    SELECT DISTINCT topic, partition_id, msg_offset, msg_timestamp
    FROM (FROM ride_messages UNION ALL FROM window_stat_messages)
),
positions AS (
    FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY group_name, topic, partition_id
                               ORDER BY committed_at DESC, next_offset DESC) = 1
)
SELECT group_name, topic, partition_id,
       next_offset AS committed_offset,
       max(msg_offset) + 1 AS end_offset,
       count(*) FILTER (coalesce(msg_offset >= next_offset, true)) AS pending_count,
       min(msg_timestamp) FILTER (coalesce(msg_offset >= next_offset, true)) AS oldest_pending_at
FROM (SELECT DISTINCT group_name, topic FROM consumer_commits)
JOIN present USING (topic)
LEFT JOIN positions USING (group_name, topic, partition_id)
GROUP BY ALL
