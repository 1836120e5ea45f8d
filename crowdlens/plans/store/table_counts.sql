SELECT unnest(['raw_posts', 'user_profiles']) AS table_name,
    unnest([(SELECT count(*) FROM stored_posts), (SELECT count(*) FROM stored_profiles)])
        AS row_count
