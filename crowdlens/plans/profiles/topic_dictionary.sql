-- uses: topic_lists
SELECT file_name, topic, used_defaults, len(words) AS list_length,
    coalesce(array_to_string(list_sort(words), '; '), '') AS keywords
FROM topic_lists
