WITH
-- @include _distinct_battles
,
-- @include _player_rows
, r AS (
    SELECT tag, battle_time, battle_key, coalesce(result = 'win', false) AS w,
           sum(CASE WHEN result = 'win' THEN 0 ELSE 1 END) OVER (PARTITION BY tag ORDER BY battle_time, battle_key ROWS UNBOUNDED PRECEDING) AS run,
           row_number() OVER (PARTITION BY tag ORDER BY battle_time DESC, battle_key DESC) AS rn_desc
    FROM player_rows
), streaks AS (SELECT tag, run, count(*) AS len, min(battle_time) AS start FROM r WHERE w GROUP BY tag, run),
best AS (SELECT tag, max(len) AS longest, first(start ORDER BY len DESC, start ASC) AS longest_start FROM streaks GROUP BY tag),
totals AS (SELECT tag, count(*) AS n FROM r GROUP BY tag),
last_row AS (SELECT tag, run, w FROM r WHERE rn_desc = 1)
SELECT t.tag, t.n AS n_battles, coalesce(b.longest, 0) AS longest_streak, b.longest_start,
       CASE WHEN l.w THEN s.len ELSE 0 END AS current_streak
FROM totals t JOIN last_row l USING (tag) LEFT JOIN best b USING (tag) LEFT JOIN streaks s ON s.tag = l.tag AND s.run = l.run
