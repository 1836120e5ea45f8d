-- uses: measured_posts
WITH cells AS (
    SELECT source, count(*) AS all_posts, unnest(range(168)) AS cell
    FROM stored_posts
    GROUP BY source
)
SELECT c.source, (cell // 24 + 1)::INTEGER AS day_of_week, (cell % 24)::INTEGER AS hour_of_day,
    count(id) AS posts, count(id) / all_posts AS share, avg(engagement) AS mean_engagement
FROM cells c
LEFT JOIN measured_posts p
    ON p.source = c.source AND (isodow(created_at) - 1) * 24 + hour(created_at) = cell
GROUP BY c.source, cell, all_posts
