WITH
-- @include _distinct_battles
SELECT card_id, count(*) AS n_decks, count(*) FILTER (WHERE result = 'win') AS n_wins,
       count(*) FILTER (WHERE result = 'draw') AS n_draws,
       (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate
FROM deck_cards GROUP BY card_id
