-- uses: measured_posts
WITH spaced AS (
    SELECT author, source,
        (epoch_us(created_at) - lag(epoch_us(created_at)) OVER timeline) / 3600e6 AS pause
    FROM measured_posts
    WHERE authored
    WINDOW timeline AS (PARTITION BY source, author ORDER BY created_at)
)
SELECT author AS username, source, count(*) AS posts, avg(pause) AS mean_pause_hours,
    max(pause) AS longest_pause_hours,
    (stddev_pop(pause) - avg(pause)) / nullif(stddev_pop(pause) + avg(pause), 0) AS burstiness
FROM spaced
GROUP BY author, source
HAVING count(*) >= 5
