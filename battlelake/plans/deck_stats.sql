WITH
-- @include _distinct_battles
SELECT deck, CAST(len(deck) AS INTEGER) AS n_cards, count(*) AS n_uses, count(DISTINCT player.tag) AS n_players,
       count(*) FILTER (WHERE result = 'win') AS n_wins, count(*) FILTER (WHERE result = 'loss') AS n_losses,
       count(*) FILTER (WHERE result = 'draw') AS n_draws, (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate
FROM decks GROUP BY deck
