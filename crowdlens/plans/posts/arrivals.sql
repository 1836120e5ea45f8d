-- The posts of each input, told apart by origin: 'batches', 'responses' or 'all_sources'.
-- uses: fetches, ingest_posts, widened_batches
SELECT 'batches' AS origin, * FROM fetches
UNION ALL BY NAME
SELECT 'responses' AS origin, *, score + 2 * num_comments AS engagement FROM ingest_posts
UNION ALL BY NAME
SELECT 'all_sources' AS origin, *, score + 2 * num_comments AS engagement FROM widened_batches
