-- uses: stop_words
WITH texts AS (
    SELECT id, regexp_extract_all(lower(concat(title, ' ', body)), '[\p{L}\p{Nd}]+') AS tokens
    FROM stored_posts
), words AS (
    SELECT id, generate_subscripts(tokens, 1) AS position, unnest(tokens) AS token FROM texts
)
SELECT *, strlen(token) > 2 AND token NOT IN (SELECT word FROM stop_words) AS is_keyword FROM words
