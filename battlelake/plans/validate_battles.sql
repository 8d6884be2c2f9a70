WITH catalog AS (SELECT list(card_id) AS ids FROM cards),
recs AS (
    SELECT extracted_at, type, boatBattleSide, battleTime, team, opponent,
           coalesce(team, []) || coalesce(opponent, []) AS players, catalog.ids AS ids
    FROM battles, catalog
), per AS (
    SELECT extracted_at,
           CASE WHEN battleTime IS NULL OR NOT regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z')
                     OR try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ') IS NULL THEN 1 ELSE 0 END AS bad_time,
           CASE WHEN coalesce(len(team), 0) = 0 OR coalesce(len(opponent), 0) = 0 THEN 1 ELSE 0 END AS empty_side,
           len(list_filter(players, lambda p: p.crowns IS NULL OR p.crowns < 0 OR p.crowns > 3)) AS crowns_range,
           len(list_filter(flatten(list_transform(players, lambda p: coalesce(p.cards, []))), lambda c: c.level > c.maxLevel)) AS level_above_max,
           len(list_filter(coalesce(team, []), lambda p: p.cards IS NULL OR (len(p.cards) <> 8 AND NOT coalesce(type = 'boatRaid' AND boatBattleSide = 'defender' AND len(p.cards) = 0, false))))
         + len(list_filter(coalesce(opponent, []), lambda p: p.cards IS NULL OR (len(p.cards) <> 8 AND NOT coalesce(type = 'boatRaid' AND boatBattleSide = 'attacker' AND len(p.cards) = 0, false)))) AS deck_size,
           len(list_filter(flatten(list_transform(players, lambda p: coalesce(p.cards, []))),
                           lambda c: c.id IS NOT NULL AND NOT list_contains(ids, c.id))) AS unknown_card
    FROM recs
), long AS (
    UNPIVOT per ON bad_time, empty_side, crowns_range, level_above_max, deck_size, unknown_card INTO NAME rule VALUE items
)
SELECT extracted_at, rule, count(*) FILTER (WHERE items > 0) AS n_records, sum(items) AS n_items
FROM long GROUP BY extracted_at, rule
