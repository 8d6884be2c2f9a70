SELECT battleTime, boatBattleSide, boatBattleWon, deckSelection, isHostedMatch, isLadderTournament,
       newTowersDestroyed, prevTowersDestroyed, remainingTowers, type,
       gameMode.id AS gameMode_id, gameMode.name AS gameMode_name, arena.id AS arena_id, arena.name AS arena_name, source_file
FROM battles
