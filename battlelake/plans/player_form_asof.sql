WITH
-- @include _distinct_battles
,
-- @include _player_rows
, earlier AS (
    SELECT r.battle_key, r.tag, e.battle_time, e.st, e.tc, e.result, e.tag IS NOT NULL AS found,
           row_number() OVER (PARTITION BY r.battle_key, r.tag ORDER BY e.battle_time DESC, e.battle_key DESC) AS place,
           row_number() OVER (PARTITION BY r.battle_key, r.tag, e.st IS NULL ORDER BY e.battle_time DESC, e.battle_key DESC) AS place_shown
    FROM player_rows r LEFT JOIN player_rows e ON e.tag = r.tag AND e.battle_time < r.battle_time
    WHERE r.tag IS NOT NULL
)
SELECT battle_key, tag,
       max(st + coalesce(tc, 0)) FILTER (WHERE st IS NOT NULL AND place_shown = 1) AS trophies,
       max(battle_time) FILTER (WHERE st IS NOT NULL AND place_shown = 1) AS trophies_time,
       count(*) FILTER (WHERE found AND place <= 10) AS n_recent,
       avg(CASE WHEN result = 'win' THEN 1.0 ELSE 0.0 END) FILTER (WHERE found AND place <= 10) AS recent_win_rate
FROM earlier GROUP BY battle_key, tag
