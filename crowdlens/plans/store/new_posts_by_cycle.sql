WITH firsts AS (
    SELECT DISTINCT ON (id) cycle_id, source
    FROM fetched_posts ANTI JOIN stored_posts USING (id)
    ORDER BY cycle_id, seq
)
SELECT cycle_id, source, count(*) AS new_posts FROM firsts GROUP BY ALL
