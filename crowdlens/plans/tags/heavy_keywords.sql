-- uses: post_tokens
SELECT token, count(*) AS approx_count, (sum(count(*)) OVER ())::BIGINT AS total_tokens
FROM post_tokens
WHERE is_keyword
GROUP BY token
QUALIFY approx_count >= 0.0015 * total_tokens
