-- uses: usable_responses
SELECT cycle_id, place::INTEGER AS story_rank, coalesce(item::BIGINT, 0) AS item_id,
    fetched_at AS listed_at
FROM usable_responses, unnest(body -> '$[*]') WITH ORDINALITY AS listed(item, place)
WHERE kind = 'hn_top' AND request_key = '' AND place <= 50
