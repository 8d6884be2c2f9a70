WITH
-- @include _line_elements
, good AS (
    SELECT source_file, line_no, elems FROM line_elements
    WHERE valid AND jt IN ('OBJECT', 'ARRAY') AND coalesce(list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')), true)
), parsed AS (
    SELECT source_file, line_no, unnest(elems) AS e FROM good
)
SELECT source_file, line_no,
       CASE WHEN json_type(e, '$.battleTime') = 'VARCHAR' THEN e ->> '$.battleTime'
            WHEN json_type(e, '$.battleTime') IS NULL OR json_type(e, '$.battleTime') = 'NULL' THEN NULL
            ELSE CAST(e -> '$.battleTime' AS VARCHAR) END AS battleTime,
       CAST(CASE WHEN json_type(e, '$.team') = 'ARRAY' THEN json_array_length(e, '$.team') END AS INTEGER) AS n_team,
       CAST(NULL AS VARCHAR) AS corrupt
FROM parsed
UNION ALL
SELECT source_file, line_no, NULL, NULL, line FROM line_elements
WHERE NOT blank AND NOT coalesce(valid AND jt IN ('OBJECT', 'ARRAY') AND coalesce(list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')), true), false)
