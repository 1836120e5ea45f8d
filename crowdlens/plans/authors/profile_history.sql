-- uses: built_profiles
SELECT username, source, cycle_id,
    row_number() OVER versions AS version_no,
    lead(cycle_id) OVER versions AS replaced_in_cycle,
    avg_score,
    avg_score - lag(avg_score) OVER versions AS avg_score_change,
    len(keywords) - len(list_intersect(keywords, lag(keywords, 1, []) OVER versions))
        AS new_keywords
FROM built_profiles
WHERE origin = 'batches'
WINDOW versions AS (PARTITION BY username, source ORDER BY cycle_id)
