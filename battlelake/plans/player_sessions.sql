WITH
-- @include _distinct_battles
,
-- @include _player_rows
, flagged AS (
    SELECT *, CASE WHEN lag(battle_time) OVER w IS NULL OR battle_time - lag(battle_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM player_rows WINDOW w AS (PARTITION BY tag ORDER BY battle_time, battle_key)
), numbered AS (
    SELECT *, sum(s) OVER (PARTITION BY tag ORDER BY battle_time, battle_key ROWS UNBOUNDED PRECEDING) AS sn FROM flagged
)
SELECT tag, min(battle_time) AS session_start, max(battle_time) AS session_end, count(*) AS n_battles,
       count(*) FILTER (WHERE result = 'win') AS n_wins, coalesce(sum(tc), 0) AS net_trophies
FROM numbered GROUP BY tag, sn
