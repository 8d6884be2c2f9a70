WITH
-- @include _distinct_battles
, pb AS (SELECT arena.id AS arena_id, player FROM player_battles),
hp AS (SELECT arena_id, unnest(player.princessTowersHitPoints) AS v FROM pb),
per_arena AS (
    SELECT arena_id, count(*) AS n, avg(coalesce(len(player.princessTowersHitPoints), 0)) AS mean_towers_left,
           (count(*) FILTER (WHERE player.kingTowerHitPoints IS NULL)) / count(*) AS king_down_rate
    FROM pb GROUP BY arena_id
), hp_arena AS (SELECT arena_id, avg(v) AS mean_princess_hp FROM hp GROUP BY arena_id),
three AS (
    SELECT arena.id AS arena_id,
           (count(*) FILTER (WHERE list_bool_or(list_transform(team || opponent, lambda p: p.crowns = 3)))) / count(*) AS three_crown_rate
    FROM distinct_battles GROUP BY arena.id
)
SELECT p.arena_id, p.n AS n_player_battles, p.mean_towers_left, p.king_down_rate, h.mean_princess_hp, t.three_crown_rate
FROM per_arena p LEFT JOIN hp_arena h USING (arena_id) JOIN three t USING (arena_id)
