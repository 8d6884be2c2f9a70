WITH
-- @include _side_cards
SELECT r.source_file AS raw_file_name, r.battleTime, t.seq AS pos, t.p.tag AS team_tag, t.c.id AS team_card_id,
       o.p.tag AS opponent_tag, o.c.id AS opponent_card_id
FROM side_cards t
JOIN side_cards o ON o.rid = t.rid AND o.seq = t.seq AND o.side = 'opponent'
JOIN records r ON r.rid = t.rid
WHERE t.side = 'team'
