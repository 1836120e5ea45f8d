-- uses: publish_database
SELECT unnest(['merged', 'compacted']) AS stage, * FROM publish_database
