WITH
-- @include _distinct_battles
, calendar AS (SELECT *, row_number() OVER (ORDER BY released_at, patch_id) AS place FROM patches),
placed AS (SELECT deck, result, (SELECT max(place) FROM calendar WHERE released_at <= battle_time) AS place FROM decks),
totals AS (SELECT place, count(*) AS decks FROM placed GROUP BY place),
used AS (SELECT place, card_id, count(*) AS n, count(*) FILTER (WHERE result = 'win') AS wins
         FROM (SELECT place, result, unnest(deck) AS card_id FROM placed WHERE place IS NOT NULL) GROUP BY ALL),
pairs AS (SELECT place, card_id FROM used UNION SELECT place + 1, card_id FROM used)
SELECT c.patch_id, p.card_id,
       nullif(array_to_string(list_sort(list_distinct(list_transform(list_filter(c.changes, lambda x: x.card_id = p.card_id), lambda x: x.kind))), ','), '') AS change,
       coalesce(u.n, 0) AS n_decks, coalesce(u.n, 0) / t.decks AS usage_rate, u.wins / u.n AS win_rate,
       CASE WHEN b.decks IS NOT NULL THEN coalesce(v.n, 0) / b.decks END AS prev_usage_rate, v.wins / v.n AS prev_win_rate
FROM pairs p JOIN calendar c USING (place) JOIN totals t USING (place)
LEFT JOIN totals b ON b.place = p.place - 1
LEFT JOIN used u ON u.place = p.place AND u.card_id = p.card_id
LEFT JOIN used v ON v.place = p.place - 1 AND v.card_id = p.card_id
