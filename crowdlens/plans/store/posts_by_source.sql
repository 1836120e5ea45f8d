SELECT source, count(*) AS posts FROM stored_posts GROUP BY source
