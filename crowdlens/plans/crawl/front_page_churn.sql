-- uses: hn_top_ids
WITH ranks AS (
    SELECT cycle_id, item_id, min(story_rank) AS best FROM hn_top_ids GROUP BY ALL
), lists AS (
    SELECT cycle_id, map(list(item_id), list(best)) AS current FROM ranks GROUP BY cycle_id
), successive AS (
    SELECT *, lag(cycle_id) OVER (ORDER BY cycle_id) AS previous_cycle_id,
        lag(current) OVER (ORDER BY cycle_id) AS previous
    FROM lists
)
SELECT cycle_id, previous_cycle_id, len(map_keys(current)) AS stories,
    len([item FOR item IN map_keys(current) IF previous[item] IS NULL]) AS entered,
    len([item FOR item IN map_keys(previous) IF current[item] IS NULL]) AS dropped_out,
    list_avg([abs(current[item] - previous[item]) FOR item IN map_keys(current)]) AS mean_rank_move
FROM successive
WHERE previous_cycle_id IS NOT NULL
