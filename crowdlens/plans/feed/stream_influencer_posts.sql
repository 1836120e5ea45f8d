-- uses: logged_posts, scored_stored_profiles
SELECT partition_id, msg_offset, id, post.source, author, engagement, influence_score, ai_interest
FROM logged_posts post
JOIN scored_stored_profiles profile ON profile.source = post.source AND username = author
WHERE influence_score > 0.5
