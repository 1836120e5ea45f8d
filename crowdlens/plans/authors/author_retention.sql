-- uses: measured_posts
WITH weeks AS (
    SELECT source, author, date_trunc('week', created_at)::DATE AS week,
        min(week) OVER (PARTITION BY source, author) AS cohort_week
    FROM measured_posts
    WHERE authored
), sizes AS (
    SELECT source, cohort_week, count(DISTINCT author) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT source, cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_later,
    count(DISTINCT author) AS active_authors, cohort_size, active_authors / cohort_size AS retention
FROM weeks JOIN sizes USING (source, cohort_week)
GROUP BY source, cohort_week, weeks_later, cohort_size
