-- uses: measured_posts, default_topics
WITH matched AS (
    SELECT created_at::DATE AS post_day, source, topic, engagement,
        list_has_any([lower(t) FOR t IN tag_set], words) AS on_topic
    FROM measured_posts, default_topics
)
SELECT post_day, source, topic, count(*) AS posts, count(*) FILTER (on_topic) AS topic_posts,
    topic_posts / posts AS share,
    coalesce(sum(engagement) FILTER (on_topic), 0)::BIGINT AS topic_engagement
FROM matched
GROUP BY post_day, source, topic
