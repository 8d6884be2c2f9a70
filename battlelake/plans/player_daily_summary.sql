WITH
-- @include _distinct_battles
,
-- @include _player_rows
SELECT tag, day, count(*) AS n_battles, count(*) FILTER (WHERE result = 'win') AS n_wins,
       count(*) FILTER (WHERE result = 'loss') AS n_losses, count(*) FILTER (WHERE result = 'draw') AS n_draws,
       sum(crowns) AS crowns, sum(tc) AS trophy_change,
       first(st + tc ORDER BY battle_time DESC, battle_key DESC) FILTER (WHERE st IS NOT NULL AND tc IS NOT NULL) AS last_trophies
FROM player_rows GROUP BY tag, day
