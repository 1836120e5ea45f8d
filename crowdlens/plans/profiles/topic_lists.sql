-- The entries of each topic that a dictionary file puts in force.
-- uses: default_topics
WITH members AS (
    SELECT file_name, member.key AS topic, member.value AS entries, member.id AS place,
        member.type = 'NULL' OR member.type = 'ARRAY' AND len(
            [t FOR t IN json_type(member.value, '$[*]') IF t NOT IN ('VARCHAR', 'NULL')]
        ) = 0 AS fits
    FROM topic_files,
        json_each(CASE WHEN try(json_type(file_text)) = 'OBJECT' THEN file_text END) AS member
), usable AS (
    SELECT file_name FROM members GROUP BY file_name HAVING bool_and(fits)
)
SELECT file_name, topic, false AS used_defaults,
    coalesce([coalesce(w, '') FOR w IN last(entries ORDER BY place) ->> '$[*]'], []) AS words
FROM members SEMI JOIN usable USING (file_name)
GROUP BY file_name, topic
UNION ALL
SELECT file_name, topic, true, words
FROM topic_files, default_topics
WHERE file_name NOT IN (SELECT file_name FROM usable)
