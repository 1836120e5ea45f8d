-- uses: measured_posts
WITH timed AS (SELECT *, TIMESTAMPTZ '2025-03-01 00:00:00+00' AS computed_at FROM measured_posts)
SELECT id, 'virality' AS name, least(greatest(engagement / 5000, 0), 1) AS score,
    0.8::DOUBLE AS confidence, 'Engagement as a share of 5000' AS description, computed_at
FROM timed
UNION ALL
SELECT id, 'freshness', exp(least(epoch_us(created_at) - epoch_us(computed_at), 0) / 86400e6),
    0.95::DOUBLE, 'Shrinks by a factor of e for every 24 hours of age', computed_at
FROM timed
