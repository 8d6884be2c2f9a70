WITH
-- @include _distinct_battles
, s AS (SELECT player.tag AS tag, day, deck, lag(deck) OVER (PARTITION BY player.tag ORDER BY battle_time, battle_key) AS prev FROM decks)
SELECT tag, day, count(*) AS n_battles, count(*) FILTER (WHERE prev IS NOT NULL AND prev <> deck) AS n_switches,
       count(DISTINCT deck) AS n_decks
FROM s GROUP BY tag, day
