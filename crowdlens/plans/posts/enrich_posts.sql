-- uses: tagged_arrivals
SELECT cycle_id, seq, id, coalesce(array_to_string(tags, '; '), '') AS tags, engagement
FROM tagged_arrivals
WHERE origin = 'batches'
