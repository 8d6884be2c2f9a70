WITH
-- @include _distinct_battles
, rows AS (SELECT type, gameMode.name AS game_mode, arena.name AS arena, battle_key, player.tag AS tag, player.crowns AS crowns
           FROM player_battles)
SELECT type, game_mode, arena, CAST(CASE grouping(type, game_mode, arena) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
       count(DISTINCT battle_key) AS n_battles, count(DISTINCT tag) AS n_players, avg(crowns) AS avg_crowns
FROM rows GROUP BY ROLLUP (type, game_mode, arena)
