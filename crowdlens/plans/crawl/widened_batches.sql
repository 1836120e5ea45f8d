-- Each finished cycle's batch, followed by the posts that other sites gave while it was the latest.
-- uses: fetches, ingest_posts
WITH finished AS (
    SELECT * FROM crawl_cycles WHERE finished_at IS NOT NULL
), together AS (
    SELECT [0, 0, seq] AS place, * EXCLUDE (seq) FROM ingest_posts
    UNION ALL BY NAME
    SELECT [1, f.cycle_id, seq] AS place, f.* EXCLUDE (seq, engagement) REPLACE (coalesce(
        (SELECT last(cycle_id ORDER BY started_at, cycle_id) FROM finished
         WHERE started_at <= f.fetched_at),
        (SELECT first(cycle_id ORDER BY started_at, cycle_id) FROM finished)) AS cycle_id)
    FROM fetches f
    WHERE source NOT IN ('hackernews', 'reddit')
)
SELECT row_number() OVER (PARTITION BY cycle_id ORDER BY place) AS seq, * EXCLUDE (place)
FROM together
WHERE cycle_id IS NOT NULL
