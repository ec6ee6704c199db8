, items AS (
  SELECT ra.id AS assessment_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id, trim(u.it.points, E' \t\r\n') AS tok
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
last AS (
  SELECT i.* FROM items i
  WHERE i.item_pos = (SELECT max(j.item_pos) FROM items j WHERE j.assessment_id = i.assessment_id
                      AND j.criterion_id IS NOT DISTINCT FROM i.criterion_id)),
sums AS (
  SELECT assessment_id,
         sum(CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok AS DOUBLE) END) AS s
  FROM last GROUP BY ALL)
SELECT ra.id AS assessment_id, ra.rubric_id, ra.score, coalesce(s.s, 0.0) AS item_sum, ra.score - coalesce(s.s, 0.0) AS difference
FROM ra LEFT JOIN sums s ON s.assessment_id = ra.id
WHERE ra.score IS NOT NULL AND abs(ra.score - coalesce(s.s, 0.0)) > 1e-9
