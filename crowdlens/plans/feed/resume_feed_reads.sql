-- uses: replay_posts
WITH numbered AS (
    SELECT *, max(msg_offset) OVER own + 1 AS end_offset,
        CASE
            WHEN row_number() OVER (ORDER BY partition_id, msg_offset) <= 3 THEN 1
            WHEN msg_offset < (min(msg_offset) OVER own + max(msg_offset) OVER own + 1) >> 1 THEN 2
            ELSE 3
        END AS read_no
    FROM replay_posts
    WINDOW own AS (PARTITION BY partition_id)
)
SELECT partition_id, msg_offset, read_no, accepted, id, source, author, title, fetched_at,
    max(msg_offset) OVER (PARTITION BY partition_id, read_no) + 1 AS next_offset,
    end_offset - next_offset AS offsets_left
FROM numbered
