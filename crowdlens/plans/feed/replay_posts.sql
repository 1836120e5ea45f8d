-- uses: logged_posts
SELECT partition_id, msg_offset, message.sent_at, id IS NOT NULL AS accepted,
    id, source, author, title, body, url, score, num_comments,
    CASE WHEN accepted THEN coalesce(array_to_string(tags, '; '), '') END AS tags,
    subreddit, created_at, fetched_at
FROM message_log message LEFT JOIN logged_posts USING (partition_id, msg_offset)
