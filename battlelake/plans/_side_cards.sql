-- Common table expressions: every record's team and opponent card sequences, numbered from 0.
records AS (
    SELECT row_number() OVER () AS rid, * FROM battles
),
side_players AS (
    SELECT rid, 'team' AS side, generate_subscripts(team, 1) AS ppos, unnest(team) AS p FROM records
    UNION ALL
    SELECT rid, 'opponent', generate_subscripts(opponent, 1), unnest(opponent) FROM records
),
side_cards_raw AS (
    SELECT rid, side, ppos, p, generate_subscripts(p.cards, 1) AS cpos, unnest(p.cards) AS c
    FROM side_players WHERE p.cards IS NOT NULL
),
side_cards AS (
    SELECT rid, side, p, c, row_number() OVER (PARTITION BY rid, side ORDER BY ppos, cpos) - 1 AS seq
    FROM side_cards_raw
)
