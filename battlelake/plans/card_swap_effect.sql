WITH
-- @include _distinct_battles
, used AS (SELECT deck, count(*) AS n, count(*) FILTER (WHERE result = 'win') / count(*) AS rate FROM decks GROUP BY deck),
swapped AS (SELECT n, rate, card, list_filter(deck, lambda c: c <> card) AS others FROM (SELECT *, unnest(deck) AS card FROM used)),
matches AS (
    SELECT a.card AS card_a, b.card AS card_b, a.rate AS rate_a, b.rate AS rate_b, a.n * b.n / (a.n + b.n) AS weight
    FROM swapped a JOIN swapped b ON a.others = b.others AND a.card < b.card
)
SELECT card_a, card_b, count(*) AS n_pairs, sum(weight * rate_a) / sum(weight) AS win_rate_a, sum(weight * rate_b) / sum(weight) AS win_rate_b
FROM matches GROUP BY card_a, card_b
