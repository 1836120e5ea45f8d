-- uses: built_profiles
SELECT cycle_id, username, source, tech_interest, finance_interest, ai_interest, high_influence,
    influence_score, activity_consistency, recency
FROM built_profiles
WHERE origin = 'batches'
