-- Each arrival's keywords with their count and first position.
-- uses: arrivals, stop_words
WITH texts AS (
    SELECT origin, cycle_id, seq,
        regexp_extract_all(lower(title || ' ' || body), '[\p{L}\p{Nd}]+') AS tokens
    FROM arrivals
), words AS (
    SELECT origin, cycle_id, seq, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM texts
)
SELECT origin, cycle_id, seq, token, count(*) AS occurrences, min(place) AS first_position
FROM words
WHERE strlen(token) > 2 AND token NOT IN (SELECT word FROM stop_words)
GROUP BY ALL
