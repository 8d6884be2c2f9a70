WITH
-- @include _distinct_battles
, per_deck AS (
    SELECT arena.id AS arena_id, deck, count(*) AS n_uses, count(*) FILTER (WHERE result = 'win') AS n_wins,
           (count(*) FILTER (WHERE result = 'win')) / count(*) AS win_rate
    FROM decks GROUP BY arena.id, deck
), names AS (SELECT arena.id AS arena_id, min(arena.name) AS arena_name FROM decks GROUP BY arena.id),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY arena_id ORDER BY n_uses DESC, win_rate DESC, array_to_string(deck, ',') ASC) AS INTEGER) AS rank
    FROM per_deck
)
SELECT r.arena_id, n.arena_name, r.rank, r.deck, r.n_uses, r.n_wins, r.win_rate
FROM ranked r JOIN names n USING (arena_id) WHERE r.rank <= 10
