, pairs AS (
  SELECT DISTINCT course_id, assignment_id, assessment_id, rubric_id FROM rrows WHERE assessment_id IS NOT NULL),
items AS (
  SELECT ra.id AS assessment_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id, trim(u.it.points, E' \t\r\n') AS tok
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
last AS (
  SELECT i.assessment_id, i.criterion_id, TRY_CAST(i.tok AS DOUBLE) AS points FROM items i
  WHERE i.item_pos = (SELECT max(j.item_pos) FROM items j WHERE j.assessment_id = i.assessment_id
                      AND j.criterion_id IS NOT DISTINCT FROM i.criterion_id)
    AND regexp_full_match(coalesce(i.tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
crit AS (
  SELECT rubric_id, criterion_id, CAST(min(pos) - 1 AS INTEGER) AS criterion_pos, arg_min(points, pos) AS max_points FROM (
    SELECT r.id AS rubric_id, u.c.id AS criterion_id, u.c.points AS points, u.pos AS pos
    FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u) GROUP BY ALL),
per AS (
  SELECT p.rubric_id, l.criterion_id, c.criterion_pos, c.max_points, p.course_id, p.assignment_id,
         count(*) AS n, sum(l.points) AS s
  FROM pairs p JOIN last l ON l.assessment_id = p.assessment_id
  JOIN crit c ON c.rubric_id = p.rubric_id AND c.criterion_id = l.criterion_id
  GROUP BY ALL),
overall AS (
  SELECT rubric_id, criterion_id, sum(s) / sum(n) AS rubric_mean, count(*) AS k FROM per GROUP BY ALL)
SELECT p.rubric_id, p.criterion_id, p.criterion_pos, p.course_id, p.assignment_id, p.n, p.s / p.n AS mean_points,
       o.rubric_mean, p.s / p.n - o.rubric_mean AS drift,
       CASE WHEN p.max_points IS NOT NULL AND p.max_points <> 0 THEN (p.s / p.n - o.rubric_mean) / p.max_points END AS drift_pct
FROM per p JOIN overall o USING (rubric_id, criterion_id) WHERE o.k >= 2
