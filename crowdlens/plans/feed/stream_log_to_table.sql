-- uses: logged_posts
WITH versions AS (SELECT * FROM stored_posts UNION ALL BY NAME SELECT * FROM logged_posts)
SELECT id, source, author, title, body, url,
    last(score) OVER life AS score,
    last(num_comments) OVER life AS num_comments,
    coalesce(array_to_string(tags, '; '), '') AS tags,
    subreddit, created_at,
    last(fetched_at) OVER life AS fetched_at
FROM versions
WINDOW life AS (PARTITION BY id ORDER BY place NULLS FIRST
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER life = 1
