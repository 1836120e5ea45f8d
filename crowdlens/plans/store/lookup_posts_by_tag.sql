SELECT id, source, author, title, score, num_comments, created_at
FROM stored_posts
WHERE list_contains(tags, 'python')
