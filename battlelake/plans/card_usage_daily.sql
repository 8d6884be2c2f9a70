WITH
-- @include _distinct_battles
, per_day AS (SELECT day, count(*) AS day_decks FROM decks GROUP BY day)
SELECT c.day, c.card_id, count(*) AS n_decks, count(*) / any_value(p.day_decks) AS usage_rate,
       count(*) FILTER (WHERE c.result = 'win') AS n_wins
FROM deck_cards c JOIN per_day p USING (day)
GROUP BY c.day, c.card_id
