-- uses: measured_posts
SELECT source, regexp_extract(lower(url), '^https?://(www\.)?([^/?#:]*)', 2) AS host,
    count(*) AS posts, count(DISTINCT url) AS links,
    count(DISTINCT author) FILTER (authored) AS authors,
    sum(engagement)::BIGINT AS total_engagement
FROM measured_posts
WHERE host <> ''
GROUP BY source, host
