-- Holds for a log read in one batch. Over several, a record may come from any message of its id.
-- uses: logged_posts
SELECT DISTINCT ON (id) id, partition_id, msg_offset, source, author, title, created_at
FROM logged_posts ANTI JOIN stored_posts USING (id)
ORDER BY place
