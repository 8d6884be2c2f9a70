WITH
-- @include _distinct_battles
, total AS (SELECT count(*) AS n FROM decks),
singles AS (SELECT card_id, count(*) AS n FROM deck_cards GROUP BY card_id),
pairs AS (
    SELECT a.card_id AS card_a, b.card_id AS card_b, count(*) AS n_decks, count(*) FILTER (WHERE a.result = 'win') AS wins
    FROM (SELECT row_number() OVER () AS did, result, deck FROM decks) d,
         LATERAL (SELECT unnest(d.deck) AS card_id, d.result AS result) a,
         LATERAL (SELECT unnest(d.deck) AS card_id) b
    WHERE a.card_id < b.card_id
    GROUP BY a.card_id, b.card_id
    HAVING count(*) >= 50
)
SELECT p.card_a, p.card_b, p.n_decks, p.wins / p.n_decks AS win_rate, p.n_decks / t.n AS support,
       (p.n_decks / t.n) / ((sa.n / t.n) * (sb.n / t.n)) AS lift
FROM pairs p, total t, singles sa, singles sb
WHERE sa.card_id = p.card_a AND sb.card_id = p.card_b
