SELECT row_number() OVER (ORDER BY fetched_at DESC, id)::INTEGER AS list_rank,
    id, source, author, title[:60] AS title, score
FROM stored_posts
QUALIFY list_rank <= 10
