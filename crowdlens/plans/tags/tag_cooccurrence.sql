-- uses: tag_uses
WITH counted AS (SELECT id, tag, count(*) OVER (PARTITION BY tag) AS uses FROM tag_uses)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts, a.uses AS posts_a, b.uses AS posts_b,
    count(*) * (SELECT count(*) FROM stored_posts) / (a.uses * b.uses) AS lift
FROM counted a JOIN counted b ON a.id = b.id AND a.tag < b.tag
GROUP BY a.tag, b.tag, a.uses, b.uses
HAVING count(*) >= 3
