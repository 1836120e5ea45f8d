-- uses: tagged_arrivals, cycles_to_post_table
SELECT id, row_number() OVER (PARTITION BY id ORDER BY cycle_id, seq) AS message_no,
    sent.title, coalesce(array_to_string(sent.tags, '; '), '') AS tags,
    sent.score, sent.num_comments, sent.fetched_at,
    kept.title AS mirror_title, kept.score AS mirror_score,
    kept.num_comments AS mirror_num_comments, kept.fetched_at AS mirror_fetched_at
FROM tagged_arrivals sent JOIN cycles_to_post_table kept USING (id)
WHERE origin = 'responses'
