-- The built-in topics and their keywords.
SELECT topic, string_split(words, ' ') AS words
FROM (VALUES
    ('tech_interest', 'api backend cloud database docker frontend golang kubernetes python rust'),
    ('finance_interest', 'bitcoin crypto etf fund investment market portfolio stock trading yield'),
    ('ai_interest', 'ai gpt inference learning llm machine model neural training transformer'),
    ('high_influence', 'announce ask build create launch new open release show source')
) AS topics(topic, words)
