-- uses: ingest_posts, checked_responses, older_cycles
WITH batches AS (
    SELECT cycle_id, unnest([
        if(cycle_id IN (SELECT cycle_id FROM older_cycles), 'older', 'newer'), 'rerun']) AS batch
    FROM crawl_cycles
    WHERE finished_at IS NOT NULL
), met AS (
    SELECT cycle_id, id, source, author FROM ingest_posts
    UNION ALL BY NAME
    SELECT cycle_id, verdict FROM checked_responses WHERE verdict <> 'ok'
)
SELECT min(cycle_id) AS first_cycle, max(cycle_id) AS last_cycle,
    count(DISTINCT cycle_id) AS cycles, count(verdict) AS rejected, count(id) AS posts,
    count(id) FILTER (batch <> 'rerun') AS sent, count(DISTINCT id) AS post_rows,
    count(DISTINCT [source, author]) FILTER (author NOT IN ('', '[deleted]')) AS profile_rows
FROM batches LEFT JOIN met USING (cycle_id)
GROUP BY batch
