-- uses: fetches
WITH readings AS (
    SELECT *, row_number() OVER course AS place, lag(engagement) OVER course AS previous
    FROM fetches
    WINDOW course AS (PARTITION BY id ORDER BY fetched_at, cycle_id, seq)
)
SELECT id, count(*) AS fetches,
    arg_min(engagement, place) AS first_engagement,
    arg_max(engagement, place) AS last_engagement,
    max(engagement) AS peak_engagement,
    count(*) FILTER (engagement < previous) AS drops,
    (max(epoch_us(fetched_at)) - min(epoch_us(fetched_at))) / 3600e6 AS hours_tracked,
    (last_engagement - first_engagement) / nullif(hours_tracked, 0) AS gain_per_hour
FROM readings
GROUP BY id
