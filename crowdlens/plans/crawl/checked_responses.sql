-- Each distinct response with its parsed body and its verdict.
WITH parsed AS (
    SELECT DISTINCT *, CASE WHEN json_valid(payload) THEN payload END AS body
    FROM api_responses
), typed AS (
    SELECT *,
        CASE kind
            WHEN 'hn_top' THEN []::JSON[]
            WHEN 'hn_item' THEN [body -> '$']
            ELSE [body -> '$', body -> '$.data'] || (body -> '$.data.children[*]')
                || (body -> '$.data.children[*].data')
        END AS objects,
        [body -> CASE kind
            WHEN 'hn_top' THEN '$' WHEN 'hn_item' THEN '$.kids' ELSE '$.data.children'
        END] AS lists,
        CASE kind
            WHEN 'hn_top' THEN body -> '$[*]'
            WHEN 'hn_item' THEN (body -> ['$.id', '$.score', '$.descendants', '$.time'])
                || (body -> '$.kids[*]')
            ELSE (body -> '$.data.children[*].data.score')
                || (body -> '$.data.children[*].data.num_comments')
        END AS integers,
        body -> '$.data.children[*].data.created_utc' AS numbers
    FROM parsed
)
SELECT cycle_id, kind, request_key, fetched_at, body,
    CASE
        WHEN status IS DISTINCT FROM 200 THEN 'http_error'
        WHEN body IS NULL OR kind NOT IN ('hn_top', 'hn_item', 'reddit_listing')
            OR len([v FOR v IN objects IF json_type(v) NOT IN ('OBJECT', 'NULL')]) > 0
            OR len([v FOR v IN lists IF json_type(v) NOT IN ('ARRAY', 'NULL')]) > 0
            OR len([v FOR v IN integers IF json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'NULL')]) > 0
            OR len([v FOR v IN numbers
                    IF json_type(v) NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'NULL')]) > 0
            THEN 'undecodable'
        WHEN kind = 'hn_item' AND (body ->> '$.id') IS NULL THEN 'no_id'
        ELSE 'ok'
    END AS verdict
FROM typed
