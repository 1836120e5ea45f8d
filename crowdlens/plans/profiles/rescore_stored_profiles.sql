-- uses: scoring_topics
WITH entries AS (
    SELECT topic, len(words) AS list_length, unnest(list_distinct(words)) AS word
    FROM scoring_topics
    WHERE file_name = 'wide.json'
), keywords AS (
    SELECT username, source, lower(unnest(top_keywords)) AS word FROM stored_profiles
)
SELECT username, source, topic, count(*) AS matches, least(count(*) / list_length, 1) AS score
FROM keywords JOIN entries USING (word)
GROUP BY username, source, topic, list_length
