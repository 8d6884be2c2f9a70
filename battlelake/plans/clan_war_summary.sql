WITH
-- @include _distinct_battles
, members AS (SELECT battle_key, day, side, result, player.tag AS tag, player.clan.tag AS clan_tag FROM player_battles WHERE player.clan.tag IS NOT NULL),
fought AS (
    SELECT * FROM members m
    WHERE EXISTS (SELECT 1 FROM members o WHERE o.battle_key = m.battle_key AND o.side <> m.side)
      AND NOT EXISTS (SELECT 1 FROM members o WHERE o.battle_key = m.battle_key AND o.side <> m.side AND o.clan_tag = m.clan_tag)
)
SELECT CAST(date_trunc('week', day) AS DATE) AS week_start, clan_tag, count(DISTINCT battle_key) AS n_battles,
       count(DISTINCT battle_key) FILTER (WHERE result = 'win') AS n_wins,
       count(DISTINCT battle_key) FILTER (WHERE result = 'win') / count(DISTINCT battle_key) AS win_rate, count(DISTINCT tag) AS n_members
FROM fought GROUP BY week_start, clan_tag
