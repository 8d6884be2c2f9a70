WITH
-- @include _distinct_battles
, costs AS (
    SELECT d.did, any_value(d.result) AS result, any_value(d.trophies) AS trophies, sum(c.elixir) AS total, count(c.elixir) AS n_known
    FROM (SELECT row_number() OVER () AS did, result, player.startingTrophies AS trophies, deck FROM decks) d
    LEFT JOIN LATERAL (SELECT unnest(d.deck) AS card_id) x ON TRUE
    LEFT JOIN cards c ON c.card_id = x.card_id
    GROUP BY d.did
)
SELECT CAST(floor(2 * total / n_known) / 2 AS DOUBLE) AS bucket, count(*) AS n_decks,
       count(*) FILTER (WHERE result = 'win') AS n_wins, (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate,
       avg(trophies) AS mean_trophies
FROM costs WHERE n_known > 0 GROUP BY 1
