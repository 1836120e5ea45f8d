-- uses: hn_top_ids, hn_posts
SELECT listed.cycle_id, story_rank, item.* EXCLUDE (cycle_id, request_key)
FROM hn_top_ids listed
JOIN hn_posts item ON item.cycle_id = listed.cycle_id AND request_key = item_id::VARCHAR
