-- Common table expressions: each raw line classified, with its top-level JSON elements.
lines_classified AS (
    SELECT *, regexp_matches(line, '^\s*$') AS blank,
           NOT regexp_matches(line, '^\s*$') AND json_valid(line) AS valid
    FROM battle_lines
),
lines_typed AS (
    SELECT *, CASE WHEN valid THEN json_type(line::JSON) END AS jt FROM lines_classified
),
line_elements AS (
    SELECT *, CASE WHEN jt = 'OBJECT' THEN [line::JSON] WHEN jt = 'ARRAY' THEN json_extract(line::JSON, '$[*]') END AS elems
    FROM lines_typed
)
