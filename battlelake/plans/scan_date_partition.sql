SELECT source_file, file_time, battleTime, type, deckSelection, isHostedMatch, isLadderTournament, boatBattleSide, boatBattleWon,
       newTowersDestroyed, prevTowersDestroyed, remainingTowers, gameMode, arena,
       list_transform(team, lambda p: p.tag) AS team_tags, list_transform(opponent, lambda p: p.tag) AS opponent_tags
FROM battles WHERE extracted_at = DATE '2025-03-10'
