-- uses: cycles_to_profile_table, cycles_to_post_table
SELECT profile.*, count(id) AS table_posts,
    sum(coalesce(score, 0) + 2 * coalesce(num_comments, 0))::BIGINT AS table_engagement
FROM cycles_to_profile_table profile
LEFT JOIN cycles_to_post_table post ON post.source = profile.source AND author = username
GROUP BY ALL
