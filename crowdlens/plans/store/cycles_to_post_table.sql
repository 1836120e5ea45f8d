-- uses: merged_posts
SELECT * EXCLUDE (origin) FROM merged_posts WHERE origin = 'responses'
