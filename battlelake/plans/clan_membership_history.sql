WITH
-- @include _appearances
, r AS (SELECT p.tag AS tag, p.clan.tag AS clan_tag, p.clan.name AS clan_name, bt FROM appearances),
f AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(clan_tag) OVER w IS NOT DISTINCT FROM clan_tag THEN 0 ELSE 1 END AS c
    FROM r WINDOW w AS (PARTITION BY tag ORDER BY bt, clan_tag NULLS FIRST)
), n AS (SELECT *, sum(c) OVER (PARTITION BY tag ORDER BY bt, clan_tag NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM f),
runs AS (SELECT tag, run, any_value(clan_tag) AS clan_tag, last(clan_name ORDER BY bt) AS clan_name, min(bt) AS valid_from, count(*) AS n
         FROM n GROUP BY tag, run)
SELECT tag, clan_tag, clan_name, valid_from, lead(valid_from) OVER w AS valid_to, n AS n_appearances,
       lead(run) OVER w IS NULL AS is_current
FROM runs WINDOW w AS (PARTITION BY tag ORDER BY run)
