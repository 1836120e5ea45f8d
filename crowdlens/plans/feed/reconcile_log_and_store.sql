-- uses: logged_posts
WITH published AS (
    SELECT DISTINCT ON (id) *, count(*) OVER (PARTITION BY id) AS copies
    FROM logged_posts
    ORDER BY place DESC
)
SELECT id, coalesce(copies, 0) AS messages,
    p.fetched_at AS log_fetched_at, s.fetched_at AS store_fetched_at,
    CASE
        WHEN s.id IS NULL THEN 'log_only'
        WHEN p.id IS NULL THEN 'store_only'
        WHEN s.fetched_at < p.fetched_at THEN 'store_behind'
        WHEN s.fetched_at > p.fetched_at THEN 'store_ahead'
        WHEN coalesce(s.score, 0) <> p.score OR coalesce(s.num_comments, 0) <> p.num_comments
            THEN 'counts_differ'
        ELSE 'equal'
    END AS finding
FROM published p FULL JOIN stored_posts s USING (id)
