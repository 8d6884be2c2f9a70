WITH
-- @include _distinct_battles
, wdecks AS (SELECT *, CAST(floor(date_diff('second', TIMESTAMP '2025-03-03 00:00:00', battle_time) / 604800) AS BIGINT) AS week FROM decks),
per_week AS (SELECT week, count(*) AS week_decks FROM wdecks GROUP BY week),
usage AS (
    SELECT w.week, w.card_id, count(*) AS n_decks, count(*) / any_value(p.week_decks) AS usage_rate
    FROM (SELECT week, unnest(deck) AS card_id FROM wdecks) w JOIN per_week p USING (week)
    GROUP BY w.week, w.card_id
), first_week AS (SELECT min(week) AS w FROM per_week)
SELECT CAST(DATE '2025-03-03' + INTERVAL (u.week * 7) DAY AS DATE) AS week_start, u.card_id, u.n_decks, u.usage_rate,
       CASE WHEN u.week = f.w THEN NULL ELSE coalesce(p.usage_rate, 0.0) END AS prev_rate,
       u.usage_rate - CASE WHEN u.week = f.w THEN NULL ELSE coalesce(p.usage_rate, 0.0) END AS change
FROM usage u CROSS JOIN first_week f LEFT JOIN usage p ON p.week = u.week - 1 AND p.card_id = u.card_id
