-- uses: scored_stored_profiles
SELECT row_number() OVER (ORDER BY ai_interest DESC, username, source)::INTEGER AS list_rank,
    username, source, ai_interest AS ai_score, influence_score AS influence
FROM scored_stored_profiles
WHERE ai_interest > 0.5
QUALIFY list_rank <= 20
