-- Common table expression: object records of each line, with their position in the line.
parsed_records AS (
    SELECT source_file, line_no, file_time, CAST(pos - 1 AS INTEGER) AS element, e
    FROM (SELECT source_file, line_no, file_time, unnest(elems) AS e, generate_subscripts(elems, 1) AS pos
          FROM line_elements WHERE valid AND jt IN ('OBJECT', 'ARRAY'))
    WHERE json_type(e) = 'OBJECT'
)
