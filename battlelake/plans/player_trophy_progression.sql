WITH
-- @include _distinct_battles
,
-- @include _player_rows
SELECT tag, battle_key, battle_time, CAST(row_number() OVER w AS INTEGER) AS seq, st AS starting_trophies, tc AS trophy_change,
       sum(tc) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_change, st + tc AS trophies_after
FROM player_rows WHERE tc IS NOT NULL
WINDOW w AS (PARTITION BY tag ORDER BY battle_time, battle_key)
