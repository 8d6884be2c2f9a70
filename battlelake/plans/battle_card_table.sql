WITH
-- @include _side_cards
SELECT r.battleTime, r.boatBattleSide, r.boatBattleWon, r.deckSelection, r.isHostedMatch, r.isLadderTournament,
       r.newTowersDestroyed, r.prevTowersDestroyed, r.remainingTowers, r.type,
       r.gameMode.id AS gameMode_id, r.gameMode.name AS gameMode_name, r.arena.id AS arena_id, r.arena.name AS arena_name,
       t.p.crowns AS team_crowns, t.p.kingTowerHitPoints AS team_kingTowerHitPoints, t.p.name AS team_name,
       t.p.startingTrophies AS team_startingTrophies, t.p.tag AS team_tag, t.p.trophyChange AS team_trophyChange,
       t.p.clan.badgeId AS team_clan_badgeId, t.p.clan.name AS team_clan_name, t.p.clan.tag AS team_clan_tag,
       t.p.princessTowersHitPoints[1] AS team_princessTowersHitPoints_1, t.p.princessTowersHitPoints[2] AS team_princessTowersHitPoints_2,
       t.c.id AS team_cards_id, t.c.level AS team_cards_level, t.c.maxLevel AS team_cards_maxLevel, t.c.name AS team_cards_name,
       t.c.starLevel AS team_cards_starLevel, t.c.iconUrls.medium AS team_cards_iconUrls_medium,
       r.source_file AS raw_file_name,
       CASE WHEN r.battleTime IS NOT NULL THEN md5(r.source_file || r.battleTime) END AS hash_id,
       o.p.crowns AS opponent_crowns, o.p.kingTowerHitPoints AS opponent_kingTowerHitPoints, o.p.name AS opponent_name,
       o.p.startingTrophies AS opponent_startingTrophies, o.p.tag AS opponent_tag, o.p.trophyChange AS opponent_trophyChange,
       o.p.clan.badgeId AS opponent_clan_badgeId, o.p.clan.name AS opponent_clan_name, o.p.clan.tag AS opponent_clan_tag,
       o.p.princessTowersHitPoints[1] AS opponent_princessTowersHitPoints_1, o.p.princessTowersHitPoints[2] AS opponent_princessTowersHitPoints_2,
       o.c.id AS opponent_cards_id, o.c.level AS opponent_cards_level, o.c.maxLevel AS opponent_cards_maxLevel, o.c.name AS opponent_cards_name,
       o.c.starLevel AS opponent_cards_starLevel, o.c.iconUrls.medium AS opponent_cards_iconUrls_medium
FROM side_cards t
JOIN side_cards o ON o.rid = t.rid AND o.seq = t.seq AND o.side = 'opponent'
JOIN records r ON r.rid = t.rid
WHERE t.side = 'team'
