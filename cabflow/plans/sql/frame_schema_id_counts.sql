-- Messages per topic, first byte and schema id.
WITH frames AS (
    SELECT *,
           if(octet_length(msg_value) >= 5, ('0x' || hex(msg_value)[1:2])::INTEGER, NULL) AS magic,
           if(octet_length(msg_value) >= 5, ('0x' || hex(msg_value)[3:10])::BIGINT, NULL) AS id
    FROM (FROM ride_messages UNION ALL FROM window_stat_messages)
)
SELECT topic, magic AS magic_byte, id::VARCHAR AS schema_id,
       EXISTS (FROM schema_versions known
               WHERE magic = 0 AND known.schema_id = id AND subject = topic || '-value'
              ) AS registered,
       count(*) AS message_count,
       sum(greatest(octet_length(msg_value) - 5, 0))::BIGINT AS body_bytes,
       min(msg_timestamp) AS first_seen,
       max(msg_timestamp) AS last_seen
FROM frames
GROUP BY topic, magic, id
