-- uses: widened_batches
WITH marked AS (
    SELECT cycle_id, source, CASE WHEN author NOT IN ('', '[deleted]') THEN author END AS profile,
        row_number() OVER (PARTITION BY id ORDER BY cycle_id, seq) = 1
            AND id NOT IN (SELECT id FROM stored_posts) AS post_is_new,
        cycle_id = min(cycle_id) OVER (PARTITION BY source, author)
            AND [source, author] NOT IN (SELECT [source, username] FROM stored_profiles)
            AS profile_is_new
    FROM widened_batches
), counted AS (
    SELECT cycle_id, source, count(*) AS posts, count(*) FILTER (post_is_new) AS new_posts,
        count(DISTINCT profile) AS profiles,
        count(DISTINCT profile) FILTER (profile_is_new) AS new_profiles
    FROM marked
    GROUP BY ALL
)
SELECT cycle_id,
    unnest(['crawled', 'published', 'posts_stored', 'profiles_built', 'profiles_stored']) AS step,
    source,
    unnest([posts, posts, posts, profiles, profiles]) AS row_count,
    unnest([NULL, NULL, new_posts, NULL, new_profiles]) AS new_rows
FROM counted
UNION ALL
SELECT cycle_id, 'finished', '', coalesce(sum(posts), 0)::BIGINT, NULL
FROM crawl_cycles LEFT JOIN counted USING (cycle_id)
WHERE finished_at IS NOT NULL
GROUP BY cycle_id
