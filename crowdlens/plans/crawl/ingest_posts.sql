-- uses: hn_top_stories, reddit_posts
WITH crawled AS (
    SELECT [0, story_rank, 0] AS place, * EXCLUDE (story_rank) FROM hn_top_stories
    UNION ALL
    SELECT [1, list_position, child_position], p.* EXCLUDE (request_key, child_position)
    FROM reddit_posts p JOIN crawl_targets t ON t.subreddit = p.request_key
)
SELECT cycle_id, row_number() OVER (PARTITION BY cycle_id ORDER BY place) AS seq,
    * EXCLUDE (cycle_id, place)
FROM crawled
WHERE cycle_id IN (SELECT cycle_id FROM crawl_cycles WHERE finished_at IS NOT NULL)
