-- uses: ingest_posts, older_cycles, cycles_to_database
WITH held(attempts, target, source, row_key, amount, moment) AS (
    SELECT if(cycle_id IN (SELECT cycle_id FROM older_cycles), [1, 2, 3], [2, 3]),
        'feed', source, id, score + 2 * num_comments, fetched_at
    FROM ingest_posts
    UNION ALL
    SELECT [1], 'raw_posts', source, id, coalesce(score, 0) + 2 * coalesce(num_comments, 0),
        fetched_at
    FROM stored_posts
    UNION ALL
    SELECT [1, 2], 'user_profiles', source, username, coalesce(total_engagement, 0), updated_at
    FROM stored_profiles
    UNION ALL
    SELECT if(table_name = 'raw_posts', [2, 3], [3]), table_name, source, row_key, engagement,
        refreshed_at
    FROM cycles_to_database
)
SELECT attempt, target, source, count(*) AS row_count, count(DISTINCT row_key) AS key_count,
    sum(amount)::BIGINT AS engagement, max(moment) AS latest
FROM (SELECT unnest(attempts) AS attempt, * FROM held)
GROUP BY ALL
