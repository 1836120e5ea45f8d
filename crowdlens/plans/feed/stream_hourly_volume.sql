-- uses: logged_posts
SELECT date_trunc('hour', fetched_at) AS window_start, source,
    count(*) AS messages,
    count(*) - count(DISTINCT (id, fetched_at)) AS resent,
    count(DISTINCT id) AS posts,
    count(*) FILTER (sent_at > fetched_at + INTERVAL 15 MINUTES) AS late_messages
FROM logged_posts
GROUP BY ALL
