-- uses: measured_posts
SELECT id,
    count(*) OVER earlier AS prior_posts,
    count(*) OVER (timeline RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING) AS posts_last_7d,
    CASE WHEN prior_posts > 0 THEN least(greatest(avg(engagement) OVER earlier / 1000, 0), 1) END
        AS prior_influence,
    (epoch_us(created_at) - max(epoch_us(created_at)) OVER earlier) / 3600e6 AS hours_since_previous
FROM measured_posts
WHERE authored
WINDOW timeline AS (PARTITION BY source, author ORDER BY epoch_us(created_at)),
    earlier AS (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
