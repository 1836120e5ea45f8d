-- uses: fetches
WITH scored AS (
    SELECT cycle_id, id,
        least(greatest(engagement / 5000, 0), 1) AS virality,
        max(epoch_us(fetched_at)) OVER (PARTITION BY cycle_id) - epoch_us(created_at) AS age,
        exp(-(greatest(age, 0) / 3600e6) / 24) AS freshness
    FROM fetches
    QUALIFY seq = max(seq) OVER (PARTITION BY cycle_id, id)
)
SELECT cycle_id,
    row_number() OVER (PARTITION BY cycle_id ORDER BY virality * freshness DESC, id)::INTEGER
        AS heat_rank,
    id, virality, freshness, virality * freshness AS heat
FROM scored
QUALIFY heat_rank <= 10
