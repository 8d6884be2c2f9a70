SELECT battleTime, boatBattleSide, boatBattleWon, deckSelection, isHostedMatch, isLadderTournament,
       newTowersDestroyed, prevTowersDestroyed, remainingTowers, type,
       gameMode.id AS gameMode_id, gameMode.name AS gameMode_name, arena.id AS arena_id, arena.name AS arena_name,
       source_file AS raw_file_name,
       p.crowns AS team_crowns, p.kingTowerHitPoints AS team_kingTowerHitPoints, p.name AS team_name,
       p.princessTowersHitPoints AS team_princessTowersHitPoints, p.startingTrophies AS team_startingTrophies,
       p.tag AS team_tag, p.trophyChange AS team_trophyChange,
       p.clan.badgeId AS team_clan_badgeId, p.clan.name AS team_clan_name, p.clan.tag AS team_clan_tag
FROM (SELECT *, unnest(team) AS p FROM battles)
