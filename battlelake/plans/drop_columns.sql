SELECT source_file, extracted_at, battleTime, type, deckSelection, isHostedMatch, isLadderTournament,
       boatBattleSide, boatBattleWon, newTowersDestroyed, prevTowersDestroyed, remainingTowers,
       arena.id AS arena_id, arena.name AS arena_name, gameMode.id AS gameMode_id, gameMode.name AS gameMode_name
FROM battles
