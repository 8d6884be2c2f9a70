WITH
-- @include _distinct_battles
, per_day AS (SELECT day, count(*) AS day_decks FROM decks GROUP BY day)
, deck_rarity AS (
    SELECT d.did, any_value(d.day) AS day, any_value(d.result) AS result, c.rarity, count(*) AS n_cards
    FROM (SELECT row_number() OVER () AS did, day, result, deck FROM decks) d
    JOIN LATERAL (SELECT unnest(d.deck) AS card_id) x ON TRUE
    JOIN cards c ON c.card_id = x.card_id
    GROUP BY d.did, c.rarity
)
SELECT r.day, r.rarity, count(*) AS n_decks, count(*) / any_value(p.day_decks) AS usage_rate,
       sum(r.n_cards) / any_value(p.day_decks) AS mean_cards,
       count(*) FILTER (WHERE r.result = 'win') AS n_wins,
       (count(*) FILTER (WHERE r.result = 'win')) / count(*) AS win_rate
FROM deck_rarity r JOIN per_day p USING (day)
GROUP BY r.day, r.rarity
