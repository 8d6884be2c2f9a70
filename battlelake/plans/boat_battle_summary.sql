WITH
-- @include _distinct_battles
SELECT arena.id AS arena_id, count(*) AS n_battles,
       count(*) FILTER (WHERE boatBattleSide IS NOT NULL AND boatBattleWon IS NOT NULL AND
                        ((boatBattleSide = 'attacker' AND boatBattleWon) OR (boatBattleSide = 'defender' AND NOT boatBattleWon))) AS attacker_wins,
       count(*) FILTER (WHERE boatBattleSide IS NULL OR boatBattleWon IS NULL) AS unknown,
       avg(newTowersDestroyed) AS mean_new_towers, avg(prevTowersDestroyed) AS mean_prev_towers, avg(remainingTowers) AS mean_remaining
FROM distinct_battles WHERE type = 'boatRaid' GROUP BY arena.id
