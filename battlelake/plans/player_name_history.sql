WITH
-- @include _appearances
, r AS (SELECT p.tag AS tag, p.name AS name, bt FROM appearances),
f AS (
    SELECT *, CASE WHEN row_number() OVER w > 1 AND lag(name) OVER w IS NOT DISTINCT FROM name THEN 0 ELSE 1 END AS c
    FROM r WINDOW w AS (PARTITION BY tag ORDER BY bt, name NULLS FIRST)
), n AS (SELECT *, sum(c) OVER (PARTITION BY tag ORDER BY bt, name NULLS FIRST ROWS UNBOUNDED PRECEDING) AS run FROM f),
runs AS (SELECT tag, run, any_value(name) AS name, min(bt) AS valid_from, count(*) AS n FROM n GROUP BY tag, run)
SELECT tag, name, valid_from, lead(valid_from) OVER (PARTITION BY tag ORDER BY run) AS valid_to, n AS n_appearances FROM runs
