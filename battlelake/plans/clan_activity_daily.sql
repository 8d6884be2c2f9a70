WITH
-- @include _distinct_battles
,
-- @include _player_rows
, rows AS (SELECT clan.tag AS clan_tag, clan.name AS clan_name, day, tag, result, tc FROM player_rows
           WHERE clan IS NOT NULL AND clan.tag IS NOT NULL),
names AS (SELECT clan_tag, day, clan_name, count(*) AS seen FROM rows GROUP BY ALL),
best AS (SELECT clan_tag, day, first(clan_name ORDER BY seen DESC, clan_name ASC NULLS FIRST) AS clan_name FROM names GROUP BY clan_tag, day)
SELECT r.clan_tag, r.day, any_value(b.clan_name) AS clan_name, count(DISTINCT r.tag) AS n_members, count(*) AS n_battles,
       count(*) FILTER (WHERE r.result = 'win') AS n_wins, coalesce(sum(r.tc), 0) AS trophy_change
FROM rows r JOIN best b USING (clan_tag, day) GROUP BY r.clan_tag, r.day
