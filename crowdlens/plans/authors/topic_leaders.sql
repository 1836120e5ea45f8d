-- uses: tagged_arrivals, default_topics
WITH posts AS (
    SELECT source, author, tags,
        arg_max(engagement, [cycle_id, seq]) OVER (PARTITION BY id) AS final
    FROM tagged_arrivals
    WHERE origin = 'batches'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY cycle_id, seq) = 1
), totals AS (
    SELECT topic, source, author AS username,
        (sum(final) FILTER (list_has_any(tags, words)))::BIGINT AS topic_engagement,
        count(*) FILTER (list_has_any(tags, words)) AS topic_posts,
        count(*) AS all_posts
    FROM posts, default_topics
    WHERE author NOT IN ('', '[deleted]')
    GROUP BY ALL
)
SELECT topic, source,
    row_number() OVER (PARTITION BY topic, source ORDER BY topic_engagement DESC, username)::INTEGER
        AS leader_rank,
    username, topic_engagement, topic_posts, all_posts
FROM totals
WHERE topic_posts > 0
QUALIFY leader_rank <= 15
