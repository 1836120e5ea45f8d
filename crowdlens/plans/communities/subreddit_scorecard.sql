-- uses: measured_posts
SELECT source, coalesce(subreddit, '') AS subreddit, count(*) AS posts,
    count(DISTINCT author) FILTER (authored) AS authors,
    sum(engagement)::BIGINT AS total_engagement,
    list(engagement ORDER BY engagement)[(count(*) + 1) // 2] AS median_engagement,
    count(*) FILTER (engagement >= 5000) AS viral_posts,
    first(id ORDER BY engagement DESC, id) AS top_post_id
FROM measured_posts
GROUP BY ALL
