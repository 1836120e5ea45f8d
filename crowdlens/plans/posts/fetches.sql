-- The distinct fetched posts, with defaults for missing values and their engagement.
WITH filled AS (
    SELECT DISTINCT * REPLACE (
        coalesce(author, '') AS author, coalesce(title, '') AS title, coalesce(body, '') AS body,
        coalesce(url, '') AS url, coalesce(subreddit, '') AS subreddit,
        coalesce(score, 0) AS score, coalesce(num_comments, 0) AS num_comments)
    FROM fetched_posts
)
SELECT *, score + 2 * num_comments AS engagement FROM filled
