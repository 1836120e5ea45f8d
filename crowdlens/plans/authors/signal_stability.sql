-- uses: profile_signals
WITH scores AS (
    UNPIVOT profile_signals ON COLUMNS(* EXCLUDE (cycle_id, username, source))
    INTO NAME signal_name VALUE score
), successive AS (
    SELECT *,
        lag(score) OVER (PARTITION BY username, source, signal_name ORDER BY cycle_id) AS earlier
    FROM scores
)
SELECT source, signal_name, count(*) AS successions, avg(abs(score - earlier)) AS mean_change,
    CASE WHEN count(DISTINCT score) > 1 AND count(DISTINCT earlier) > 1
        THEN corr(score, earlier)
    END AS correlation
FROM successive
WHERE earlier IS NOT NULL
GROUP BY source, signal_name
