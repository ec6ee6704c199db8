, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id,
         trim(u.it.points, E' \t\r\n') AS tok, u.it.comments AS comment
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
wins AS (
  SELECT assessment_id, rubric_id, criterion_id, arg_max(tok, item_pos) AS tok, arg_max(comment, item_pos) AS comment,
         max(item_pos) AS p
  FROM items GROUP BY ALL),
wins2 AS (
  SELECT w.assessment_id, w.rubric_id, w.criterion_id, i.tok, i.comment
  FROM wins w JOIN items i ON i.assessment_id = w.assessment_id AND i.item_pos = w.p),
cls AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'ok'
                 WHEN tok = 'NaN' THEN 'nan' ELSE 'invalid' END AS st
  FROM wins2),
crit AS (
  SELECT r.id AS rubric_id, CAST(u.pos - 1 AS INTEGER) AS criterion_pos, u.c.id AS criterion_id,
         u.c.description || ' (' || CASE WHEN u.c.points = floor(u.c.points) THEN CAST(CAST(u.c.points AS BIGINT) AS VARCHAR) || '.0'
                                         ELSE CAST(u.c.points AS VARCHAR) END || ')' AS label
  FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u),
pairs AS (
  SELECT course_id, assignment_id, id AS review_id, assessment_id, rubric_id FROM rrows WHERE assessment_id IS NOT NULL)
SELECT p.course_id, p.assignment_id, p.review_id, p.assessment_id, c.criterion_id, c.criterion_pos, c.label,
       CASE WHEN w.st = 'ok' THEN TRY_CAST(w.tok AS DOUBLE) END AS points, w.st AS points_status, w.comment
FROM pairs p JOIN crit c ON c.rubric_id = p.rubric_id
LEFT JOIN cls w ON w.assessment_id = p.assessment_id AND w.criterion_id = c.criterion_id
UNION ALL
SELECT p.course_id, p.assignment_id, p.review_id, p.assessment_id, w.criterion_id, NULL, w.criterion_id,
       CASE WHEN w.st = 'ok' THEN TRY_CAST(w.tok AS DOUBLE) END, w.st, w.comment
FROM pairs p JOIN cls w ON w.assessment_id = p.assessment_id
WHERE NOT EXISTS (SELECT 1 FROM crit c WHERE c.rubric_id = p.rubric_id AND c.criterion_id = w.criterion_id)
