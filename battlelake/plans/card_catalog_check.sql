WITH entries AS (
    SELECT try_strptime(CASE WHEN regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z') THEN battleTime END, '%Y%m%dT%H%M%S.%gZ') AS t,
           unnest(flatten(list_transform(coalesce(team, []) || coalesce(opponent, []), lambda p: coalesce(p.cards, [])))) AS c
    FROM battles
), seen AS (
    SELECT c.id AS card_id, c.name AS name, c.maxLevel AS max_level, count(*) AS n_uses, min(t) AS first_seen
    FROM entries WHERE c.id IS NOT NULL GROUP BY ALL
)
SELECT s.card_id, s.name, s.max_level,
       CASE WHEN k.card_id IS NULL THEN 'unknown_id' WHEN s.name IS DISTINCT FROM k.name THEN 'name_mismatch' ELSE 'max_level_mismatch' END AS issue,
       s.n_uses, s.first_seen
FROM seen s LEFT JOIN cards k ON k.card_id = s.card_id
WHERE k.card_id IS NULL OR s.name IS DISTINCT FROM k.name OR s.max_level IS DISTINCT FROM k.max_level
