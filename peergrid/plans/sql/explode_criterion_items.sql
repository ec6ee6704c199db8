, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.criterion_id AS criterion_id,
         u.it.points AS raw, trim(u.it.points, E' \t\r\n') AS tok, u.it.comments AS comment
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
last AS (
  SELECT i.* FROM items i
  WHERE i.item_pos = (SELECT max(j.item_pos) FROM items j WHERE j.assessment_id = i.assessment_id
                      AND j.criterion_id IS NOT DISTINCT FROM i.criterion_id))
SELECT assessment_id, rubric_id, criterion_id, item_pos, raw,
       CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok AS DOUBLE) END AS points,
       CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'ok'
            WHEN tok = 'NaN' THEN 'nan' ELSE 'invalid' END AS points_status,
       comment
FROM last
