-- uses: measured_posts
WITH linked AS (
    SELECT *, first(id) OVER life AS first_post_id, first(source) OVER life AS first_source
    FROM measured_posts
    WHERE url <> ''
    WINDOW life AS (PARTITION BY url ORDER BY created_at, id)
)
SELECT url, count(*) AS posts, count(DISTINCT source) AS sources,
    sum(engagement)::BIGINT AS total_engagement, first_post_id, first_source,
    (min(epoch_us(created_at)) FILTER (source <> first_source) - min(epoch_us(created_at)))
        // 1000000 AS lag_seconds
FROM linked
GROUP BY url, first_post_id, first_source
HAVING sources > 1
