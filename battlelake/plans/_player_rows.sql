-- Common table expression: player-battles with the player's fields at top level.
player_rows AS (
    SELECT battle_key, battle_time, day, side, result, player.tag AS tag, player.name AS name, player.crowns AS crowns,
           player.startingTrophies AS st, player.trophyChange AS tc, player.clan AS clan, player.cards AS cards
    FROM player_battles
)
