-- uses: measured_posts
WITH members AS (
    SELECT subreddit, author, count(*) OVER (PARTITION BY subreddit) AS audience
    FROM measured_posts
    WHERE source = 'reddit' AND subreddit <> '' AND authored
    GROUP BY subreddit, author
)
SELECT a.subreddit AS subreddit_a, b.subreddit AS subreddit_b,
    a.audience AS authors_a, b.audience AS authors_b, count(*) AS shared_authors,
    count(*) / (a.audience + b.audience - count(*)) AS overlap
FROM members a JOIN members b ON a.author = b.author AND a.subreddit < b.subreddit
GROUP BY a.subreddit, b.subreddit, a.audience, b.audience
