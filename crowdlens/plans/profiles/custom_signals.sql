-- uses: built_profiles, scoring_topics
WITH latest AS (
    SELECT DISTINCT ON (username, source) *
    FROM built_profiles
    WHERE origin = 'batches'
    ORDER BY cycle_id DESC
)
SELECT username, source, topic AS signal_name,
    coalesce(len([k FOR k IN keywords IF k IN words]) / nullif(len(words), 0), 0) AS score
FROM latest, scoring_topics
WHERE file_name = 'custom.json'
UNION ALL
SELECT username, source, unnest(['influence_score', 'activity_consistency', 'recency']),
    unnest([influence_score, activity_consistency, recency])
FROM latest
