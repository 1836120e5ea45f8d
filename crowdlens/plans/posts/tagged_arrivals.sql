-- uses: arrivals, arrival_terms
WITH ranked AS (
    SELECT origin, cycle_id, seq, list(token ORDER BY occurrences DESC, token)[:10] AS best
    FROM arrival_terms
    GROUP BY ALL
)
SELECT arrivals.*, coalesce(best, []) AS tags
FROM arrivals LEFT JOIN ranked USING (origin, cycle_id, seq)
