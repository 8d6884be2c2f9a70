-- Common table expression: every player of every record with a compact battle time, copies included.
records_keyed AS (
    SELECT *, try_strptime(battleTime, '%Y%m%dT%H%M%S.%gZ') AS bt,
           battleTime || '|' || array_to_string(list_sort(coalesce(list_transform(team, lambda p: p.tag), [])
                                                          || coalesce(list_transform(opponent, lambda p: p.tag), [])), ',') AS bk,
           coalesce(len(team), 0) > 0 AND coalesce(len(opponent), 0) > 0 AS both_sides
    FROM battles
    WHERE regexp_full_match(battleTime, '[0-9]{8}T[0-9]{6}\.[0-9]{3}Z')
),
appearances AS (
    SELECT bt, bk, both_sides, unnest(team) AS p FROM records_keyed WHERE bt IS NOT NULL
    UNION ALL
    SELECT bt, bk, both_sides, unnest(opponent) FROM records_keyed WHERE bt IS NOT NULL
)
