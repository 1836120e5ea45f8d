-- The stored posts with their engagement, their set of tags and whether they have an author.
SELECT *,
    coalesce(score, 0) + 2 * coalesce(num_comments, 0) AS engagement,
    coalesce(list_distinct(tags), []) AS tag_set,
    coalesce(author NOT IN ('', '[deleted]'), false) AS authored
FROM stored_posts
