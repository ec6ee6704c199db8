, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id,
         trim(u.it.points, E' \t\r\n') AS tok, u.it.comments AS comment
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
last AS (
  SELECT i.*, CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'ok'
                   WHEN tok = 'NaN' THEN 'nan' ELSE 'invalid' END AS st
  FROM items i
  WHERE i.item_pos = (SELECT max(j.item_pos) FROM items j WHERE j.assessment_id = i.assessment_id
                      AND j.criterion_id IS NOT DISTINCT FROM i.criterion_id)),
crit AS (
  SELECT r.id AS rubric_id, CAST(u.pos - 1 AS INTEGER) AS criterion_pos, u.c.id AS criterion_id, u.c.points AS max_points
  FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u)
SELECT c.rubric_id, c.criterion_pos, c.criterion_id, c.max_points,
       count(*) FILTER (WHERE l.st = 'ok') AS n_ok, count(*) FILTER (WHERE l.st = 'invalid') AS n_invalid,
       count(*) FILTER (WHERE l.st = 'nan') AS n_nan,
       avg(CASE WHEN l.st = 'ok' THEN TRY_CAST(l.tok AS DOUBLE) END) AS mean_points,
       stddev_samp(CASE WHEN l.st = 'ok' THEN TRY_CAST(l.tok AS DOUBLE) END) AS stddev_points,
       CASE WHEN count(*) FILTER (WHERE l.st = 'ok') > 0 THEN
         (count(*) FILTER (WHERE l.st = 'ok' AND TRY_CAST(l.tok AS DOUBLE) = c.max_points))::DOUBLE
           / count(*) FILTER (WHERE l.st = 'ok') END AS full_marks_rate,
       count(l.comment) AS n_comments
FROM crit c LEFT JOIN last l ON l.rubric_id = c.rubric_id AND l.criterion_id = c.criterion_id
GROUP BY c.rubric_id, c.criterion_pos, c.criterion_id, c.max_points
