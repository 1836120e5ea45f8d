-- repeats: cycles_to_database, with api_responses as
SELECT api_responses.* FROM api_responses JOIN crawl_cycles USING (cycle_id)
WHERE fetched_at <= finished_at
