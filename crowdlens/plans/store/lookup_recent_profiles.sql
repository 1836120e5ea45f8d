SELECT username, source, post_count, total_engagement, first_seen, last_seen
FROM stored_profiles
WHERE source = 'hackernews' AND last_seen >= TIMESTAMPTZ '2025-02-15 00:00:00+00'
