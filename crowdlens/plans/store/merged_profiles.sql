-- The profile table after the cycles of each origin.
-- uses: built_profiles, scored_stored_profiles
WITH versions AS (
    SELECT * EXCLUDE (keywords) FROM built_profiles
    UNION ALL BY NAME
    SELECT unnest(['batches', 'responses', 'all_sources']) AS origin,
        * REPLACE (coalesce(array_to_string(top_keywords, '; '), '') AS top_keywords)
    FROM scored_stored_profiles
)
SELECT * EXCLUDE (cycle_id) REPLACE (first(first_seen) OVER life AS first_seen)
FROM versions
WINDOW life AS (PARTITION BY origin, username, source ORDER BY cycle_id NULLS FIRST)
QUALIFY lead(username) OVER life IS NULL
