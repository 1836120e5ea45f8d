-- uses: measured_posts
WITH ranked AS (
    SELECT source, count(*) AS posts, sum(engagement) AS total,
        row_number() OVER (PARTITION BY source ORDER BY total DESC, author) - 1 AS ahead,
        count(*) OVER (PARTITION BY source) AS population
    FROM measured_posts
    WHERE authored
    GROUP BY source, author
)
SELECT source, (10 * ahead // population + 1)::INTEGER AS decile, count(*) AS authors,
    sum(posts)::BIGINT AS posts, sum(total)::BIGINT AS engagement,
    sum(total) / nullif(sum(sum(total)) OVER (PARTITION BY source), 0) AS share
FROM ranked
GROUP BY source, decile
