-- uses: stored_signals
SELECT source, signal_name, count(*) AS profiles, count(*) FILTER (score > 0) AS positive,
    avg(score) AS mean_score,
    list(score ORDER BY score)[(count(*) + 1) // 2] AS median_score,
    list(score ORDER BY score)[(9 * count(*) + 9) // 10] AS p90_score,
    max(score) AS max_score
FROM stored_signals
GROUP BY source, signal_name
