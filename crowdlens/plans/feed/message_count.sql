WITH partitions AS (
    SELECT topic, max(msg_offset) + 1 AS end_offset, count(*) AS messages
    FROM message_log
    GROUP BY topic, partition_id
)
SELECT topic, count(*) AS partition_count, sum(end_offset)::BIGINT AS end_offset_total,
    sum(messages)::BIGINT AS retained, end_offset_total - retained AS expired
FROM partitions
GROUP BY topic
