WITH
-- @include _side_cards
SELECT r.source_file AS raw_file_name, r.battleTime, t.p.tag AS team_tag, t.c.id AS team_cards_id, t.seq AS row_index
FROM side_cards t JOIN records r ON r.rid = t.rid
WHERE t.side = 'team'
