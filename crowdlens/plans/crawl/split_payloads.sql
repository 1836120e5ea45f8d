-- uses: checked_responses
SELECT cycle_id, kind, request_key, verdict,
    CASE
        WHEN verdict <> 'ok' THEN NULL
        WHEN kind = 'hn_item' THEN 1
        WHEN kind = 'hn_top' THEN json_array_length(body)
        ELSE coalesce(json_array_length(body, '$.data.children'), 0)
    END::BIGINT AS entries
FROM checked_responses
