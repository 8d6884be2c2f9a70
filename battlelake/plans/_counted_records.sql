-- Common table expression: records with a battle time and two non-empty sides, keyed.
counted AS (
    SELECT *, team[1].tag AS owner,
           battleTime || '|' || array_to_string(list_sort(list_transform(team, lambda p: p.tag) || list_transform(opponent, lambda p: p.tag)), ',') AS battle_key
    FROM battles WHERE battleTime IS NOT NULL AND len(team) > 0 AND len(opponent) > 0
)
