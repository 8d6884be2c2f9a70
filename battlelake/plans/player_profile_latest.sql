WITH
-- @include _appearances
SELECT p.tag AS tag, first(p.name ORDER BY bt DESC, bk DESC) AS name, first(p.clan.tag ORDER BY bt DESC, bk DESC) AS clan_tag,
       first(p.clan.name ORDER BY bt DESC, bk DESC) AS clan_name, max(bt) AS last_battle_time,
       first(p.startingTrophies ORDER BY bt DESC, bk DESC) FILTER (WHERE p.startingTrophies IS NOT NULL) AS last_starting_trophies,
       count(DISTINCT bk) FILTER (WHERE both_sides) AS n_battles
FROM appearances GROUP BY p.tag
