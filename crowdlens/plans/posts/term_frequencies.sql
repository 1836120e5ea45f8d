-- uses: fetches, arrival_terms
WITH firsts AS (SELECT DISTINCT ON (id) id, cycle_id, seq FROM fetches ORDER BY cycle_id, seq)
SELECT id, token, occurrences, first_position
FROM firsts JOIN arrival_terms USING (cycle_id, seq)
WHERE origin = 'batches'
