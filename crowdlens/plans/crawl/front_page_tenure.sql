-- uses: hn_top_ids
SELECT item_id,
    count(DISTINCT cycle_id) AS cycles_listed,
    count(DISTINCT cycle_id) FILTER (story_rank <= 10) AS top_ten_cycles,
    min(story_rank) AS best_rank,
    first(story_rank ORDER BY cycle_id, story_rank) AS entry_rank,
    first(story_rank ORDER BY cycle_id DESC, story_rank) AS last_rank,
    first(listed_at ORDER BY cycle_id) AS first_listed_at,
    last(listed_at ORDER BY cycle_id) AS last_listed_at
FROM hn_top_ids
GROUP BY item_id
