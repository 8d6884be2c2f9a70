WITH
-- @include _distinct_battles
, per_arena AS (SELECT arena.id AS arena_id, count(*) AS arena_decks FROM decks GROUP BY arena.id),
per_card AS (SELECT arena.id AS arena_id, card_id, count(*) AS n_decks FROM deck_cards GROUP BY arena.id, card_id),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY arena_id ORDER BY n_decks DESC, card_id ASC) AS INTEGER) AS rank FROM per_card
)
SELECT r.arena_id, r.rank, r.card_id, c.name AS card_name, r.n_decks, r.n_decks / a.arena_decks AS usage_rate
FROM ranked r JOIN per_arena a USING (arena_id) LEFT JOIN cards c ON c.card_id = r.card_id
WHERE r.rank <= 5
