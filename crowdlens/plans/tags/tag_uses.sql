-- One row per stored post and distinct tag.
-- uses: measured_posts
SELECT id, subreddit, created_at, unnest(tag_set) AS tag FROM measured_posts
