-- uses: upsert_posts, upsert_profiles
WITH posts AS (
    SELECT 'before' AS stage, * EXCLUDE (tags), list_contains(tags, 'python') AS is_tagged
    FROM stored_posts
    UNION ALL BY NAME
    SELECT 'after' AS stage, merged.* EXCLUDE (tags),
        list_contains(if(old.id IS NULL, split(merged.tags, '; '), old.tags), 'python') AS is_tagged
    FROM upsert_posts merged LEFT JOIN stored_posts old ON old.id = merged.id
), profiles AS (
    SELECT 'before' AS stage, source, username, total_engagement, last_seen, updated_at
    FROM stored_profiles
    UNION ALL
    SELECT 'after', source, username, total_engagement, last_seen, updated_at FROM upsert_profiles
)
SELECT stage, lookup, source, id AS row_key, title,
    coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS engagement,
    created_at AS posted_at, fetched_at AS refreshed_at
FROM posts, (VALUES ('author'), ('time'), ('tag')) AS lookups(lookup)
WHERE CASE lookup
    WHEN 'author' THEN source = 'reddit' AND author = 'zuvo_digest_bot'
        AND created_at >= '2025-02-15' AND created_at < '2025-03-15'
    WHEN 'time' THEN created_at >= '2025-02-28' AND created_at < '2025-03-02'
    ELSE is_tagged
END
UNION ALL
SELECT stage, 'profiles', source, username, NULL, coalesce(total_engagement, 0), last_seen,
    updated_at
FROM profiles
WHERE source = 'hackernews' AND last_seen >= '2025-02-15'
