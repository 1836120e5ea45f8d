-- uses: cycles_to_post_table, cycles_to_profile_table
WITH hours AS (
    SELECT stored,
        '{' || string_agg(to_json(key) || ': ' || value, ', ' ORDER BY strlen(key), key) || '}'
            AS text
    FROM (SELECT DISTINCT active_hours AS stored FROM cycles_to_profile_table),
        json_each(CASE WHEN try(json_type(stored)) = 'OBJECT' THEN stored END)
    GROUP BY stored
)
SELECT 'raw_posts.csv' AS file_name, row_number() OVER (ORDER BY fetched_at DESC, id) AS record_no,
    source, id AS row_key, coalesce(title, '') AS detail, tags AS keywords,
    coalesce(score, 0) AS amount, strftime(fetched_at, '%Y-%m-%d %H:%M:%S') AS sort_value
FROM cycles_to_post_table
UNION ALL
SELECT 'user_profiles.csv', row_number() OVER (ORDER BY influence_score DESC, username, source),
    source, username, coalesce(hours.text, '{}'), top_keywords, coalesce(total_engagement, 0),
    round(printf('%.15g', coalesce(influence_score, 0))::DECIMAL(38, 25), 4)::VARCHAR
FROM cycles_to_profile_table LEFT JOIN hours ON stored = active_hours
