-- uses: merged_profiles, merged_posts
SELECT profile.* EXCLUDE (origin), count(id) AS table_posts,
    sum(coalesce(score, 0) + 2 * coalesce(num_comments, 0))::BIGINT AS table_engagement
FROM merged_profiles profile
LEFT JOIN merged_posts post
    ON post.origin = profile.origin AND post.source = profile.source AND author = username
WHERE profile.origin = 'all_sources'
GROUP BY ALL
