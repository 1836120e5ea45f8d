-- uses: ingest_posts
WITH marked AS (
    SELECT cycle_id, id, source,
        CASE WHEN author NOT IN ('', '[deleted]') THEN [source, author] END AS profile,
        cycle_id = min(cycle_id) OVER (PARTITION BY id)
            AND id NOT IN (SELECT id FROM stored_posts) AS post_is_new,
        cycle_id = min(cycle_id) OVER (PARTITION BY source, author)
            AND [source, author] NOT IN (SELECT [source, username] FROM stored_profiles)
            AS profile_is_new
    FROM ingest_posts
)
SELECT cycle_id,
    count(*) FILTER (source = 'hackernews') AS hn_count,
    count(*) FILTER (source = 'reddit') AS reddit_count,
    count(id) AS published,
    count(id) AS posts_stored,
    count(DISTINCT id) FILTER (post_is_new) AS new_posts,
    count(DISTINCT profile) AS profiles_stored,
    count(DISTINCT profile) FILTER (profile_is_new) AS new_profiles
FROM crawl_cycles LEFT JOIN marked USING (cycle_id)
WHERE finished_at IS NOT NULL
GROUP BY cycle_id
