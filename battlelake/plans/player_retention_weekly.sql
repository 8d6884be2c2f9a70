WITH
-- @include _distinct_battles
, plays AS (SELECT DISTINCT player.tag AS tag, CAST(date_trunc('week', day) AS DATE) AS week FROM player_battles WHERE player.tag IS NOT NULL),
cohorts AS (SELECT tag, min(week) AS cohort_week FROM plays GROUP BY tag),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM cohorts GROUP BY cohort_week),
latest AS (SELECT CAST(date_trunc('week', max(day)) AS DATE) AS week FROM distinct_battles),
grid AS (SELECT cohort_week, cohort_size, unnest(range(0, (latest.week - cohort_week) // 7 + 1)) AS weeks_later FROM sizes, latest),
active AS (SELECT cohort_week, (week - cohort_week) // 7 AS weeks_later, count(*) AS n FROM plays JOIN cohorts USING (tag) GROUP BY ALL)
SELECT cohort_week, CAST(weeks_later AS INTEGER) AS weeks_later, cohort_size, coalesce(n, 0) AS n_active, coalesce(n, 0) / cohort_size AS retention
FROM grid LEFT JOIN active USING (cohort_week, weeks_later)
