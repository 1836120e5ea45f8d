-- uses: tag_uses
WITH weighed AS (
    SELECT subreddit, tag, count(*) AS posts,
        (sum(count(*)) OVER (PARTITION BY tag))::BIGINT AS all_posts,
        posts * posts / all_posts AS weight
    FROM tag_uses
    WHERE subreddit <> ''
    GROUP BY subreddit, tag
)
SELECT subreddit,
    row_number() OVER (PARTITION BY subreddit ORDER BY weight DESC, tag)::INTEGER AS keyword_rank,
    tag, posts, all_posts, weight
FROM weighed
QUALIFY keyword_rank <= 10
