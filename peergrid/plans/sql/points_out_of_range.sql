, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.criterion_id AS criterion_id,
         trim(u.it.points, E' \t\r\n') AS tok
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
crit AS (
  SELECT rubric_id, criterion_id, arg_min(points, pos) AS max_points FROM (
    SELECT r.id AS rubric_id, u.c.id AS criterion_id, u.c.points AS points, u.pos AS pos
    FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u) GROUP BY ALL),
ok AS (
  SELECT *, TRY_CAST(tok AS DOUBLE) AS points FROM items
  WHERE regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'))
SELECT o.assessment_id, o.item_pos, o.criterion_id, o.points, c.max_points
FROM ok o JOIN crit c ON c.rubric_id = o.rubric_id AND c.criterion_id = o.criterion_id
WHERE o.points < 0 OR o.points > c.max_points
