WITH
-- @include _distinct_battles
, rows AS (
    SELECT arena.id AS arena_id, type, team[1].startingTrophies AS ts, opponent[1].startingTrophies AS os,
           team[1].crowns AS tc, opponent[1].crowns AS oc, abs(team[1].startingTrophies - opponent[1].startingTrophies) AS gap
    FROM distinct_battles WHERE team[1].startingTrophies IS NOT NULL AND opponent[1].startingTrophies IS NOT NULL
)
SELECT arena_id, type, count(*) AS n_battles, avg(gap) AS mean_gap, max(gap) AS max_gap,
       quantile_disc(gap, 0.5) AS p50_gap, quantile_disc(gap, 0.9) AS p90_gap,
       (count(*) FILTER (WHERE (ts < os AND tc > oc) OR (os < ts AND oc > tc))) / count(*) AS upset_rate
FROM rows GROUP BY arena_id, type
