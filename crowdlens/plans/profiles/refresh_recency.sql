-- uses: scored_stored_profiles
WITH idle AS (
    SELECT username, source, recency AS old_recency,
        (epoch_us(TIMESTAMPTZ '2025-03-01 00:00:00+00') - epoch_us(last_seen)) / 86400e6
            AS idle_days
    FROM scored_stored_profiles
)
SELECT username, source, idle_days,
    CASE WHEN idle_days IS NOT NULL THEN least(greatest(1 - idle_days / 30, 0), 1) END AS recency,
    old_recency,
    coalesce(old_recency > 0 AND recency = 0, false) AS went_stale
FROM idle
