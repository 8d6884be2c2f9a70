WITH RECURSIVE
-- @include _line_elements
, recs AS (
    SELECT CAST(regexp_extract(source_file, 'extracted_at=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1) AS DATE) AS day, unnest(elems) AS v
    FROM line_elements WHERE valid AND jt IN ('OBJECT', 'ARRAY')
), walk(day, path, v) AS (
    SELECT r.day, CASE WHEN json_type(r.v) = 'ARRAY' THEN '[]' ELSE j.key END, j.value
    FROM recs r, json_each(r.v) j WHERE json_type(r.v) IN ('OBJECT', 'ARRAY')
    UNION ALL
    SELECT w.day, CASE WHEN json_type(w.v) = 'ARRAY' THEN w.path || '[]' ELSE w.path || '.' || j.key END, j.value
    FROM walk w, json_each(w.v) j WHERE json_type(w.v) IN ('OBJECT', 'ARRAY')
)
SELECT day, path,
       CASE json_type(v) WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'VARCHAR' THEN 'string'
            WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer' WHEN 'HUGEINT' THEN 'integer' WHEN 'DOUBLE' THEN 'fraction'
            WHEN 'BOOLEAN' THEN 'boolean' ELSE 'null' END AS kind,
       count(*) AS n_values
FROM walk GROUP BY ALL
