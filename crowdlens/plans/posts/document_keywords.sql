-- uses: stop_words
WITH words AS (
    SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\p{L}\p{Nd}]+')) AS token FROM documents
), counted AS (
    SELECT doc_id, token, count(*) AS n,
        strlen(token) > 2 AND token NOT IN (SELECT word FROM stop_words) AS kept
    FROM words
    GROUP BY doc_id, token
)
SELECT doc_id,
    coalesce(sum(n), 0)::BIGINT AS token_count,
    coalesce(sum(n) FILTER (kept), 0)::BIGINT AS kept_count,
    coalesce(array_to_string((list(token ORDER BY n DESC, token) FILTER (kept))[:10], '; '), '')
        AS keywords
FROM documents LEFT JOIN counted USING (doc_id)
GROUP BY doc_id
