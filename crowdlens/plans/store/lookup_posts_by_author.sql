SELECT id, title, subreddit, score, num_comments, created_at
FROM stored_posts
WHERE source = 'reddit' AND author = 'zuvo_digest_bot'
    AND created_at >= TIMESTAMPTZ '2025-02-01 00:00:00+00'
    AND created_at < TIMESTAMPTZ '2025-03-01 00:00:00+00'
