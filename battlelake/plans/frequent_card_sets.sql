WITH
-- @include _distinct_battles
, total AS (SELECT count(*) AS n FROM decks),
numbered AS (SELECT row_number() OVER () AS did, deck, result FROM decks),
items AS (SELECT did, result, unnest(deck) AS c FROM numbered),
pairs AS (SELECT a.did, a.result, [a.c, b.c] AS cards FROM items a JOIN items b ON a.did = b.did AND a.c < b.c),
triples AS (SELECT p.did, p.result, p.cards || [i.c] AS cards FROM pairs p JOIN items i ON i.did = p.did AND i.c > p.cards[2]),
quads AS (SELECT t.did, t.result, t.cards || [i.c] AS cards FROM triples t JOIN items i ON i.did = t.did AND i.c > t.cards[3]),
all_sets AS (SELECT * FROM pairs UNION ALL SELECT * FROM triples UNION ALL SELECT * FROM quads)
SELECT cards, CAST(len(cards) AS INTEGER) AS size, count(*) AS n_decks, count(*) / any_value(total.n) AS support,
       (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate
FROM all_sets, total
GROUP BY cards
HAVING count(*) >= 0.02 * any_value(total.n)
