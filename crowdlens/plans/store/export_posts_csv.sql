SELECT id, source,
    coalesce(author, '') AS author,
    coalesce(title, '') AS title,
    coalesce(body[:2000], '') AS body,
    coalesce(url, '') AS url,
    coalesce(score, 0) AS score,
    coalesce(num_comments, 0) AS num_comments,
    coalesce(array_to_string(tags, '; '), '') AS tags,
    coalesce(subreddit, '') AS subreddit,
    strftime(COLUMNS('^(created|fetched)_at$'), '%Y-%m-%d %H:%M:%S')
FROM stored_posts
