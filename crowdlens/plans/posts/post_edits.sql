-- uses: fetches
SELECT id, cycle_id, seq,
    author <> lag(author) OVER course AS author_changed,
    title <> lag(title) OVER course AS title_changed,
    body <> lag(body) OVER course AS body_changed,
    author_changed AND author = '[deleted]' AS deleted,
    lag(title) OVER course AS old_title,
    title AS new_title
FROM fetches
WINDOW course AS (PARTITION BY id ORDER BY cycle_id, seq)
QUALIFY author_changed OR title_changed OR body_changed
