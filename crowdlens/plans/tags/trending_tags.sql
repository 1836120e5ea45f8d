-- uses: tag_uses
WITH daily AS (
    SELECT created_at::DATE AS post_day, tag, count(*) AS posts FROM tag_uses GROUP BY ALL
), lifted AS (
    SELECT today.*, coalesce(sum(past.posts), 0)::BIGINT AS prior_posts,
        7 * today.posts / (prior_posts + 1) AS lift
    FROM daily today
    LEFT JOIN daily past ON past.tag = today.tag AND today.post_day - past.post_day BETWEEN 1 AND 7
    WHERE today.posts >= 2
    GROUP BY today.post_day, today.tag, today.posts
)
SELECT post_day,
    row_number() OVER (PARTITION BY post_day ORDER BY lift DESC, posts DESC, tag)::INTEGER
        AS trend_rank,
    tag, posts, prior_posts, lift
FROM lifted
QUALIFY trend_rank <= 10
