WITH
-- @include _side_cards
SELECT o.p.crowns AS opponent_crowns, o.p.kingTowerHitPoints AS opponent_kingTowerHitPoints, o.p.name AS opponent_name,
       o.p.startingTrophies AS opponent_startingTrophies, o.p.tag AS opponent_tag, o.p.trophyChange AS opponent_trophyChange,
       o.p.clan.badgeId AS opponent_clan_badgeId, o.p.clan.name AS opponent_clan_name, o.p.clan.tag AS opponent_clan_tag,
       o.p.princessTowersHitPoints[1] AS opponent_princessTowersHitPoints_1, o.p.princessTowersHitPoints[2] AS opponent_princessTowersHitPoints_2,
       o.c.id AS opponent_cards_id, o.c.level AS opponent_cards_level, o.c.maxLevel AS opponent_cards_maxLevel, o.c.name AS opponent_cards_name,
       o.c.starLevel AS opponent_cards_starLevel, o.c.iconUrls.medium AS opponent_cards_iconUrls_medium
FROM side_cards o
WHERE o.side = 'opponent'
