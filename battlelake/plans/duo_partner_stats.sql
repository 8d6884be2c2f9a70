WITH
-- @include _distinct_battles
,
-- @include _player_rows
, sides AS (
    SELECT battle_key, any_value(battle_time) AS battle_time, side, list(tag) AS tags, any_value(result) AS result
    FROM player_rows
    WHERE battle_key IN (SELECT battle_key FROM distinct_battles WHERE len(team) = 2 AND len(opponent) = 2)
    GROUP BY battle_key, side
)
SELECT list_min(tags) AS tag_a, list_max(tags) AS tag_b, count(*) AS n_battles, count(*) FILTER (WHERE result = 'win') AS n_wins,
       count(*) FILTER (WHERE result = 'draw') AS n_draws, (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate,
       min(battle_time) AS first_played, max(battle_time) AS last_played
FROM sides GROUP BY 1, 2
