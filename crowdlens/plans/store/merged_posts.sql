-- The post table after the arrivals of each origin.
-- uses: tagged_arrivals
WITH versions AS (
    SELECT unnest(['batches', 'responses', 'all_sources']) AS origin, * FROM stored_posts
    UNION ALL BY NAME
    SELECT * FROM tagged_arrivals
)
SELECT origin, id, source, author, title, body, url,
    last(score) OVER life AS score,
    last(num_comments) OVER life AS num_comments,
    coalesce(array_to_string(tags, '; '), '') AS tags,
    subreddit, created_at,
    last(fetched_at) OVER life AS fetched_at
FROM versions
WINDOW life AS (PARTITION BY origin, id ORDER BY cycle_id NULLS FIRST, seq
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER life = 1
