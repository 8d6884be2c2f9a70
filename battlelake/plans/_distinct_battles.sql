-- Common table expressions: keyed records, distinct battles, player-battles, decks.
keyed AS (
    SELECT *,
           battleTime || '|' || array_to_string(list_sort(coalesce(list_transform(team, lambda p: p.tag), [])
                                                          || coalesce(list_transform(opponent, lambda p: p.tag), [])), ',') AS battle_key,
           try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ') AS battle_time
    FROM battles
    WHERE regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z')
      AND len(team) > 0 AND len(opponent) > 0
),
distinct_battles AS (
    SELECT * EXCLUDE (rn), CAST(battle_time AS DATE) AS day
    FROM (SELECT *, row_number() OVER (PARTITION BY battle_key ORDER BY file_time, source_file,
              battleTime IS NULL, type IS NULL, deckSelection IS NULL, isHostedMatch IS NULL, isLadderTournament IS NULL,
              boatBattleSide IS NULL, boatBattleWon IS NULL, newTowersDestroyed IS NULL, prevTowersDestroyed IS NULL,
              remainingTowers IS NULL, gameMode IS NULL, arena IS NULL) AS rn
          FROM keyed WHERE battle_time IS NOT NULL)
    WHERE rn = 1
),
player_battles AS (
    SELECT battle_key, battle_time, day, type, arena, gameMode, isHostedMatch, side, pos, player,
           CASE WHEN own > other THEN 'win' WHEN own = other THEN 'draw' WHEN own < other THEN 'loss' END AS result
    FROM (
        SELECT battle_key, battle_time, day, type, arena, gameMode, isHostedMatch, 'team' AS side,
               generate_subscripts(team, 1) - 1 AS pos, unnest(team) AS player,
               team[1].crowns AS own, opponent[1].crowns AS other
        FROM distinct_battles
        UNION ALL
        SELECT battle_key, battle_time, day, type, arena, gameMode, isHostedMatch, 'opponent',
               generate_subscripts(opponent, 1) - 1, unnest(opponent),
               opponent[1].crowns, team[1].crowns
        FROM distinct_battles
    )
),
decks AS (
    SELECT *, list_sort(list_distinct(list_filter(list_transform(player.cards, lambda c: c.id), lambda i: i IS NOT NULL))) AS deck
    FROM player_battles
    WHERE len(player.cards) > 0
),
deck_cards AS (
    SELECT * EXCLUDE (deck), unnest(deck) AS card_id FROM decks
)
