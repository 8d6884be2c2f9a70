WITH
-- @include _distinct_battles
, side_ids AS (
    SELECT battle_key, side, bool_or(result = 'win') AS won, list_distinct(flatten(list(list_transform(player.cards, lambda c: c.id)))) AS ids
    FROM player_battles GROUP BY battle_key, side
), cases AS (
    SELECT a.battle_key, a.won, unnest(a.ids) AS card_id, b.ids AS other
    FROM side_ids a JOIN side_ids b ON a.battle_key = b.battle_key AND a.side <> b.side
), pairs AS (
    SELECT card_id, unnest(other) AS vs_card_id, won FROM cases
)
SELECT card_id, vs_card_id, count(*) AS n_encounters, count(*) FILTER (WHERE won) AS n_wins,
       (count(*) FILTER (WHERE won)) / count(*) AS win_rate
FROM pairs WHERE card_id IS NOT NULL AND vs_card_id IS NOT NULL
GROUP BY card_id, vs_card_id
