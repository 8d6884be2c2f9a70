SELECT battleTime, boatBattleSide, boatBattleWon, deckSelection, isHostedMatch, isLadderTournament,
       newTowersDestroyed, prevTowersDestroyed, remainingTowers, type,
       gameMode.id AS gameMode_id, gameMode.name AS gameMode_name, arena.id AS arena_id, arena.name AS arena_name,
       source_file AS raw_file_name,
       p.crowns AS opponent_crowns, p.kingTowerHitPoints AS opponent_kingTowerHitPoints, p.name AS opponent_name,
       p.princessTowersHitPoints AS opponent_princessTowersHitPoints, p.startingTrophies AS opponent_startingTrophies,
       p.tag AS opponent_tag, p.trophyChange AS opponent_trophyChange,
       p.clan.badgeId AS opponent_clan_badgeId, p.clan.name AS opponent_clan_name, p.clan.tag AS opponent_clan_tag
FROM (SELECT *, unnest(opponent) AS p FROM battles)
