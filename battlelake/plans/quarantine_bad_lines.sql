WITH
-- @include _line_elements
, judged AS (
    SELECT source_file, line_no, line,
           CASE WHEN blank THEN NULL
                WHEN NOT valid THEN 'malformed'
                WHEN elems IS NULL OR len(elems) = 0 OR NOT list_bool_and(list_transform(elems, lambda x: json_type(x) = 'OBJECT')) THEN 'not_battle'
                WHEN NOT list_bool_and(list_transform(elems, lambda x:
                        coalesce(json_type(x, '$.battleTime') = 'VARCHAR', false)
                        AND coalesce(json_type(x, '$.team') = 'ARRAY' AND json_array_length(x, '$.team') > 0, false)
                        AND coalesce(json_type(x, '$.opponent') = 'ARRAY' AND json_array_length(x, '$.opponent') > 0, false))) THEN 'missing_field'
           END AS reason
    FROM line_elements
)
SELECT DISTINCT source_file, line_no, line, reason FROM judged WHERE reason IS NOT NULL
