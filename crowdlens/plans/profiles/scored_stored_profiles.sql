-- The stored profiles with the seven standard signals as columns.
-- uses: stored_signals
WITH spread AS (
    PIVOT stored_signals
    ON signal_name IN ('tech_interest', 'finance_interest', 'ai_interest', 'high_influence',
        'influence_score', 'activity_consistency', 'recency')
    USING max(score)
)
SELECT * EXCLUDE (signals) FROM stored_profiles LEFT JOIN spread USING (username, source)
