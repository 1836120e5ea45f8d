-- uses: usable_responses
SELECT cycle_id, request_key, place::INTEGER AS child_position,
    'reddit_' || coalesce(child ->> '$.data.id', '') AS id,
    'reddit' AS source,
    coalesce(child ->> '$.data.author', '') AS author,
    coalesce(child ->> '$.data.title', '') AS title,
    coalesce(child ->> '$.data.selftext', '') AS body,
    coalesce(child ->> '$.data.url', '') AS url,
    coalesce((child ->> '$.data.score')::BIGINT, 0) AS score,
    coalesce((child ->> '$.data.num_comments')::BIGINT, 0) AS num_comments,
    coalesce(child ->> '$.data.subreddit', '') AS subreddit,
    to_timestamp(trunc(coalesce((child ->> '$.data.created_utc')::DOUBLE, 0))) AS created_at,
    fetched_at
FROM usable_responses r,
    unnest(r.body -> '$.data.children[*]') WITH ORDINALITY AS listed(child, place)
WHERE kind = 'reddit_listing'
