-- uses: scored_stored_profiles
WITH objects AS (
    SELECT DISTINCT unnest([active_hours, top_subreddits]) AS stored FROM stored_profiles
), rewritten AS (
    SELECT stored,
        '{' || string_agg(to_json(key) || ': ' || value, ', ' ORDER BY strlen(key), key) || '}'
            AS text
    FROM objects, json_each(CASE WHEN try(json_type(stored)) = 'OBJECT' THEN stored END)
    GROUP BY stored
)
SELECT username, source,
    coalesce(post_count, 0) AS post_count,
    printf('%.15g', coalesce(avg_score, 0))::DECIMAL(38, 2)::VARCHAR AS avg_score,
    coalesce(total_engagement, 0) AS total_engagement,
    coalesce(array_to_string(top_keywords, '; '), '') AS top_keywords,
    coalesce(hours.text, '{}') AS active_hours,
    coalesce(subreddits.text, '{}') AS top_subreddits,
    round(printf('%.15g', coalesce(COLUMNS('_interest$|influence|consistency|recency'), 0))
        ::DECIMAL(38, 25), 4)::VARCHAR,
    strftime(COLUMNS('_seen$|updated_at'), '%Y-%m-%d %H:%M:%S')
FROM scored_stored_profiles profile
LEFT JOIN rewritten hours ON hours.stored = profile.active_hours
LEFT JOIN rewritten subreddits ON subreddits.stored = profile.top_subreddits
