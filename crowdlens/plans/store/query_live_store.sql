-- uses: cycles_to_post_table, cycles_to_profile_table, scored_stored_profiles
WITH posts AS (
    SELECT 'before' AS stage, id, source, score, fetched_at FROM stored_posts
    UNION ALL SELECT 'after', id, source, score, fetched_at FROM cycles_to_post_table
), profiles AS (
    SELECT *, row_number() OVER (
        PARTITION BY stage ORDER BY ai_interest DESC, username, source) AS place
    FROM (SELECT 'before' AS stage, * EXCLUDE (top_keywords) FROM scored_stored_profiles
          UNION ALL BY NAME SELECT 'after' AS stage, * FROM cycles_to_profile_table)
), stages(stage) AS (VALUES ('before'), ('after')), answers AS (
    SELECT stage, 'table_counts' AS question, 1 AS place, 'raw_posts' AS name, NULL AS source,
        count(id) AS value, NULL AS other_value
    FROM stages LEFT JOIN posts USING (stage) GROUP BY stage
    UNION ALL
    SELECT stage, 'table_counts', 2, 'user_profiles', NULL, count(username), NULL
    FROM stages LEFT JOIN profiles USING (stage) GROUP BY stage
    UNION ALL
    SELECT stage, 'posts_by_source', row_number() OVER (PARTITION BY stage ORDER BY source),
        'raw_posts', source, count(*), NULL
    FROM posts GROUP BY stage, source
    UNION ALL
    SELECT stage, 'recent_posts',
        row_number() OVER (PARTITION BY stage ORDER BY fetched_at DESC, id) AS place,
        id, source, score, NULL
    FROM posts QUALIFY place <= 10
    UNION ALL
    SELECT stage, 'top_ai_users', place, username, source, ai_interest, tech_interest
    FROM profiles WHERE ai_interest > 0.2 AND place <= 15
    UNION ALL
    SELECT stage, 'high_ai_users', place, username, source, ai_interest, influence_score
    FROM profiles WHERE ai_interest > 0.5 AND place <= 20
)
SELECT stage, question, place::INTEGER AS list_rank, name, source, value, other_value FROM answers
