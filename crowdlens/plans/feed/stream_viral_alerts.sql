-- uses: logged_posts
SELECT DISTINCT ON (id) id, source, author, least(engagement / 5000, 1) AS virality,
    fetched_at AS crossed_at,
    (epoch_us(fetched_at) - epoch_us(created_at)) / 3600e6 AS hours_to_cross
FROM logged_posts
WHERE engagement >= 1000
ORDER BY fetched_at, partition_id, msg_offset
