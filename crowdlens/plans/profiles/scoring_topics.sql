-- The topics that score profiles under two dictionaries, which are the defaults for an absent file.
-- uses: topic_lists, default_topics
SELECT file_name, topic, [lower(w) FOR w IN words] AS words
FROM topic_lists
WHERE topic NOT IN ('influence_score', 'activity_consistency', 'recency')
UNION ALL
SELECT file_name, topic, words
FROM (VALUES ('custom.json'), ('wide.json')) AS wanted(file_name), default_topics
WHERE file_name NOT IN (SELECT file_name FROM topic_files)
