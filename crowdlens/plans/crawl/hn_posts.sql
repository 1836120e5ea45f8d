-- uses: usable_responses
SELECT cycle_id, request_key,
    'hn_' || (r.body ->> 'id') AS id,
    'hackernews' AS source,
    coalesce(r.body ->> 'by', '') AS author,
    coalesce(r.body ->> 'title', '') AS title,
    coalesce(r.body ->> 'text', '') AS body,
    coalesce(r.body ->> 'url', '') AS url,
    coalesce((r.body ->> 'score')::BIGINT, 0) AS score,
    coalesce((r.body ->> 'descendants')::BIGINT, 0) AS num_comments,
    '' AS subreddit,
    to_timestamp(coalesce((r.body ->> 'time')::BIGINT, 0)) AS created_at,
    fetched_at
FROM usable_responses r
WHERE kind = 'hn_item'
