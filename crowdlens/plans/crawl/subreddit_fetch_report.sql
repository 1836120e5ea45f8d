-- uses: split_payloads
WITH expected AS (
    SELECT cycle_id, unnest((SELECT list(subreddit) FROM crawl_targets)) AS subreddit
    FROM crawl_cycles
)
SELECT e.cycle_id, subreddit, coalesce(verdict, 'missing') AS outcome, coalesce(entries, 0) AS posts
FROM expected e
LEFT JOIN split_payloads r
    ON r.cycle_id = e.cycle_id AND kind = 'reddit_listing' AND request_key = subreddit
