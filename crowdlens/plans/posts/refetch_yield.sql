-- uses: fetches
WITH refetched AS (
    SELECT source, (epoch_us(fetched_at) - epoch_us(created_at)) / 3600e6 AS age,
        engagement - lag(engagement) OVER course AS gain,
        [score, num_comments] <> lag([score, num_comments]) OVER course AS differs
    FROM fetches
    WINDOW course AS (PARTITION BY id ORDER BY fetched_at, cycle_id, seq)
    QUALIFY gain IS NOT NULL
)
SELECT source,
    CASE
        WHEN age < 6 THEN 0 WHEN age < 24 THEN 6 WHEN age < 72 THEN 24 WHEN age < 168 THEN 72
        ELSE 168
    END AS min_age_hours,
    count(*) AS refetches, count(*) FILTER (differs) AS changed, avg(gain) AS mean_gain,
    changed / refetches AS change_rate
FROM refetched
GROUP BY source, min_age_hours
