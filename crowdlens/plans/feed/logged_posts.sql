-- The posts in the accepted messages, with their place in the log.
WITH parsed AS (
    SELECT partition_id, msg_offset, sent_at, try(decode(msg_value)::JSON) AS v FROM message_log
), decoded AS (
    SELECT partition_id, msg_offset, sent_at,
        [epoch_us(sent_at), partition_id, msg_offset] AS place,
        v ->> 'id' AS id,
        v ->> 'source' AS source,
        coalesce(v ->> 'author', '') AS author,
        coalesce(v ->> 'title', '') AS title,
        coalesce(v ->> 'body', '') AS body,
        coalesce(v ->> 'url', '') AS url,
        coalesce(try_cast(v ->> 'score' AS BIGINT), 0) AS score,
        coalesce(try_cast(v ->> 'num_comments' AS BIGINT), 0) AS num_comments,
        v ->> '$.tags[*]' AS tags,
        coalesce(v ->> 'subreddit', '') AS subreddit,
        [try_cast(upper(t) AS TIMESTAMPTZ) FOR t IN v ->> ['created_at', 'fetched_at']
            IF t SIMILAR TO '(?i)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)'] AS times
    FROM parsed
    WHERE coalesce(json_type(v, 'score'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(v, 'num_comments'), 'NULL') IN ('BIGINT', 'UBIGINT', 'NULL')
        AND coalesce(json_type(v, 'tags'), 'NULL') IN ('ARRAY', 'NULL')
)
SELECT * EXCLUDE (times), times[1] AS created_at, times[2] AS fetched_at,
    score + 2 * num_comments AS engagement
FROM decoded
WHERE id <> '' AND source <> '' AND list_count(times) = 2
