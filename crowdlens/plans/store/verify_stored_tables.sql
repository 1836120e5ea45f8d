-- uses: measured_posts, scored_stored_profiles
SELECT unnest(['bad_tags', 'bad_created_at', 'no_profile']) AS check_name, count(*) AS checked,
    unnest([
        count(*) FILTER (tags IS NULL OR len(tags) > 10 OR list_count(tags) < len(tags)),
        count(*) FILTER (created_at > fetched_at OR epoch_us(created_at) <= 0),
        count(*) FILTER (authored AND username IS NULL)]) AS failed
FROM measured_posts post
LEFT JOIN stored_profiles profile ON profile.source = post.source AND username = author
UNION ALL
SELECT unnest(['bad_keywords', 'bad_signals', 'no_posts']), count(*),
    unnest([
        count(*) FILTER (top_keywords IS NULL OR len(top_keywords) > 15
            OR list_count(top_keywords) < len(top_keywords)),
        count(*) FILTER (len([s FOR s IN [tech_interest, finance_interest, ai_interest,
            high_influence, influence_score, activity_consistency, recency]
            IF s BETWEEN 0 AND 1]) < 7),
        count(*) FILTER (post_count IS NULL OR post_count < 1)])
FROM scored_stored_profiles
