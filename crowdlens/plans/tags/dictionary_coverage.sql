-- uses: topic_lists, stop_words
WITH words AS (
    SELECT file_name, topic, word, count(*) AS entries
    FROM (SELECT file_name, topic, lower(unnest(words)) AS word FROM topic_lists)
    GROUP BY ALL
), keywords AS (
    SELECT DISTINCT username, source, lower(unnest(top_keywords)) AS word FROM stored_profiles
)
SELECT *, (SELECT count(*) FROM keywords WHERE keywords.word = words.word) AS profiles,
    CASE
        WHEN topic IN ('influence_score', 'activity_consistency', 'recency') THEN 'topic_overridden'
        WHEN word NOT SIMILAR TO '[\p{L}\p{Nd}]+' THEN 'not_one_token'
        WHEN word IN (SELECT word FROM stop_words) THEN 'stop_word'
        WHEN strlen(word) <= 2 THEN 'too_short'
        WHEN entries > 1 THEN 'repeated'
    END AS flaw
FROM words
