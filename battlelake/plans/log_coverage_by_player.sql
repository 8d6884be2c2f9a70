WITH
-- @include _distinct_battles
, logged AS (SELECT DISTINCT team[1].tag AS tag, battle_key, battle_time FROM keyed WHERE battle_time IS NOT NULL AND team[1].tag IS NOT NULL),
logs AS (SELECT tag, min(battle_time) AS first_battle, max(battle_time) AS last_battle, count(*) AS n_logged FROM logged GROUP BY tag),
known AS (SELECT DISTINCT player.tag AS tag, battle_key, battle_time FROM player_battles)
SELECT tag, first_battle, last_battle, count(*) AS n_known, n_logged, n_logged / count(*) AS coverage
FROM logs JOIN known USING (tag) WHERE known.battle_time BETWEEN first_battle AND last_battle
GROUP BY tag, first_battle, last_battle, n_logged
