-- uses: scored_stored_profiles
WITH tried AS (
    SELECT unnest([
            CASE WHEN ai_interest > 0.2 AND influence_score > 0.2 THEN 'influential_ai' END,
            CASE WHEN tech_interest > 0.3 AND recency > 0.5 THEN 'active_tech' END,
            CASE WHEN recency < 0.2 THEN 'stale' END]) AS segment,
        username, source, ai_interest, tech_interest, influence_score, recency
    FROM scored_stored_profiles
)
SELECT * FROM tried WHERE segment IS NOT NULL
