-- Scored profiles of every cycle of each input and, with origin 'store', of all stored posts.
-- uses: tagged_arrivals, measured_posts, default_topics
WITH posts AS (
    SELECT origin, cycle_id, author, source, seq, tags, engagement, subreddit, created_at,
        max(fetched_at) OVER (PARTITION BY origin, cycle_id) AS clock
    FROM tagged_arrivals
    UNION ALL
    SELECT 'store', 0, author, source, row_number() OVER (ORDER BY created_at, id), tags,
        engagement, subreddit, created_at, TIMESTAMPTZ '2025-03-01 00:00:00+00'
    FROM measured_posts
), grouped AS (
    SELECT origin, cycle_id, author AS username, source,
        count(*) AS post_count,
        sum(engagement)::BIGINT AS total_engagement,
        flatten(list(tags ORDER BY seq)) AS all_tags,
        histogram(hour(created_at)::VARCHAR) AS hours,
        histogram(nullif(subreddit, '')) AS subreddits,
        min(created_at) AS first_seen, max(created_at) AS last_seen, max(clock) AS updated_at
    FROM posts
    WHERE author NOT IN ('', '[deleted]')
    GROUP BY ALL
), described AS (
    SELECT *, total_engagement / post_count AS avg_score,
        [t FOR t, i IN all_tags IF t IS NOT NULL AND list_position(all_tags, t) = i][:15]
            AS keywords,
        (SELECT map(list(topic), list(words)) FROM default_topics) AS topics
    FROM grouped
)
SELECT origin, cycle_id, username, source, post_count, avg_score, total_engagement, keywords,
    coalesce(array_to_string(keywords, '; '), '') AS top_keywords,
    to_json(hours)::VARCHAR AS active_hours,
    coalesce(to_json(subreddits)::VARCHAR, '{}') AS top_subreddits,
    len([k FOR k IN keywords IF lower(k) IN topics['tech_interest']]) / 10 AS tech_interest,
    len([k FOR k IN keywords IF lower(k) IN topics['finance_interest']]) / 10 AS finance_interest,
    len([k FOR k IN keywords IF lower(k) IN topics['ai_interest']]) / 10 AS ai_interest,
    len([k FOR k IN keywords IF lower(k) IN topics['high_influence']]) / 10 AS high_influence,
    least(greatest(avg_score / 1000, 0), 1) AS influence_score,
    list_sum([n / post_count * log2(post_count / n) FOR n IN map_values(hours)]) / log2(24)
        AS activity_consistency,
    least(greatest(1 - (epoch_us(updated_at) - epoch_us(last_seen)) / 86400e6 / 30, 0), 1)
        AS recency,
    first_seen, last_seen, updated_at
FROM described
