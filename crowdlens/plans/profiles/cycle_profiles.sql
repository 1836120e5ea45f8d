-- uses: built_profiles
SELECT cycle_id, username, source, post_count, avg_score, total_engagement, top_keywords,
    active_hours, top_subreddits, first_seen, last_seen, updated_at
FROM built_profiles
WHERE origin = 'batches'
