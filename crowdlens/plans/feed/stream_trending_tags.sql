-- uses: logged_posts
WITH windowed AS (
    SELECT id, tags,
        time_bucket(INTERVAL 6 HOURS, created_at) - to_hours(unnest([0, 6, 12, 18])) AS window_start
    FROM logged_posts
), counted AS (
    SELECT window_start, tag, count(DISTINCT id) AS posts
    FROM (SELECT window_start, id, unnest(list_distinct(tags)) AS tag FROM windowed)
    GROUP BY ALL
)
SELECT window_start,
    row_number() OVER (PARTITION BY window_start ORDER BY posts DESC, tag)::INTEGER AS tag_rank,
    tag, posts
FROM counted
QUALIFY tag_rank <= 10
