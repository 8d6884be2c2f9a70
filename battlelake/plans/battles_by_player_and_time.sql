WITH
-- @include _distinct_battles
, players AS (
    SELECT b.*, CASE WHEN b.side = 'team' THEN d.opponent ELSE d.team END AS others
    FROM player_battles b JOIN distinct_battles d USING (battle_key)
)
SELECT player.tag AS tag, battle_key, battle_time, type, arena.id AS arena_id, result, player.crowns AS crowns, player.trophyChange AS trophy_change,
       CASE WHEN len(player.cards) > 0 THEN list_sort(list_distinct(list_filter(list_transform(player.cards, lambda c: c.id), lambda i: i IS NOT NULL))) END AS deck,
       list_sort(list_filter(list_transform(others, lambda p: p.tag), lambda t: t IS NOT NULL)) AS opponents
FROM players WHERE player.tag IS NOT NULL
