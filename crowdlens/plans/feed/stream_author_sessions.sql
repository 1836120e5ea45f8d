-- uses: logged_posts
WITH moments AS (
    SELECT source, author, created_at, count(DISTINCT id) AS posts,
        created_at > lag(created_at) OVER (PARTITION BY source, author ORDER BY created_at)
            + INTERVAL 30 MINUTES AS after_break
    FROM logged_posts
    WHERE author NOT IN ('', '[deleted]')
    GROUP BY source, author, created_at
), numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY source, author ORDER BY created_at)
        AS sitting
    FROM moments
)
SELECT source, author, min(created_at) AS session_start, max(created_at) AS session_end,
    sum(posts)::BIGINT AS posts
FROM numbered
GROUP BY source, author, sitting
