-- uses: logged_posts
WITH in_order AS (
    SELECT *, msg_offset - lag(msg_offset) OVER log - 1 AS skipped,
        sent_at < lag(sent_at) OVER log AS goes_back
    FROM message_log
    WINDOW log AS (PARTITION BY topic, partition_id ORDER BY msg_offset)
)
SELECT topic, partition_id, count(*) AS messages,
    coalesce(sum(skipped), 0)::BIGINT AS missing_offsets,
    count(*) FILTER (id IS NULL) AS rejected,
    count(id) FILTER (msg_key IS DISTINCT FROM encode(id)) AS wrong_keys,
    count(*) FILTER (goes_back) AS out_of_order
FROM in_order LEFT JOIN logged_posts USING (partition_id, msg_offset)
GROUP BY topic, partition_id
