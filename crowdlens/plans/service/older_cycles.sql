-- The first half, rounded up, of the finished cycles.
SELECT * FROM crawl_cycles
WHERE finished_at IS NOT NULL
QUALIFY 2 * row_number() OVER (ORDER BY cycle_id) <= count(*) OVER () + 1
