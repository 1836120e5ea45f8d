-- uses: split_payloads
WITH spaced AS (
    SELECT *, epoch_us(started_at) - lag(epoch_us(started_at)) OVER (ORDER BY started_at, cycle_id)
        AS gap
    FROM crawl_cycles
)
SELECT started_at::DATE AS crawl_day,
    count(DISTINCT cycle_id) AS cycles,
    count(DISTINCT cycle_id) FILTER (finished_at IS NULL) AS unfinished,
    count(verdict) AS responses,
    count(*) FILTER (verdict = 'http_error') AS http_errors,
    count(*) FILTER (verdict IN ('undecodable', 'no_id')) AS bad_payloads,
    (http_errors + bad_payloads) / nullif(responses, 0) AS loss_rate,
    max(gap) / 1e6 AS longest_gap_seconds
FROM spaced LEFT JOIN split_payloads USING (cycle_id)
GROUP BY crawl_day
