-- Every number in the stored profiles' signals.
WITH members AS (
    SELECT DISTINCT ON (username, source, member.key) username, source, member.*
    FROM stored_profiles,
        json_each(CASE WHEN try(json_type(signals)) = 'OBJECT' THEN signals END) AS member
    ORDER BY member.id DESC
)
SELECT username, source, key AS signal_name, value::DOUBLE AS score
FROM members
WHERE type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
