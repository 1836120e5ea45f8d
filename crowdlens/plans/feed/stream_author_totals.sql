-- uses: logged_posts
WITH posts AS (
    SELECT arg_min(author, place) AS username, arg_min(source, place) AS source,
        arg_min(created_at, place) AS created_at, arg_max(engagement, place) AS engagement
    FROM logged_posts
    GROUP BY id
)
SELECT username, source, count(*) AS post_count, sum(engagement)::BIGINT AS total_engagement,
    least(greatest(avg(engagement) / 1000, 0), 1) AS influence_score,
    min(created_at) AS first_seen, max(created_at) AS last_seen
FROM posts
WHERE username NOT IN ('', '[deleted]')
GROUP BY ALL
