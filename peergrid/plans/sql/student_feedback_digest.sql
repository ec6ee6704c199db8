, given AS (
  SELECT DISTINCT course_id, assignment_id, asset_id, user_id, rubric_id, assessment_id, total_score
  FROM rrows WHERE assessment_id IS NOT NULL),
said AS (
  SELECT DISTINCT r.course_id, r.assignment_id, r.asset_id, r.user_id, r.rubric_id, u.pos, u.c.comment AS comment
  FROM rr r JOIN submissions s ON s.id = r.asset_id AND s.user_id = r.user_id,
       (SELECT unnest(s.submission_comments) AS c, generate_subscripts(s.submission_comments, 1) AS pos) u
  WHERE u.c.author_id = r.assessor_id AND u.c.comment IS NOT NULL),
work AS (
  SELECT course_id, assignment_id, asset_id, user_id, rubric_id FROM given
  UNION SELECT course_id, assignment_id, asset_id, user_id, rubric_id FROM said),
items AS (
  SELECT ra.id AS assessment_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id,
         trim(u.it.points, E' \t\r\n') AS tok, u.it.comments AS comment
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
wins AS (
  SELECT assessment_id, criterion_id, comment,
         CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(tok AS DOUBLE) END AS points
  FROM items WHERE criterion_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY assessment_id, criterion_id ORDER BY item_pos DESC) = 1),
crit AS (
  SELECT r.id AS rubric_id, u.pos, u.c.id AS criterion_id,
         coalesce(u.c.description, 'None') || ' (' || coalesce(CAST(u.c.points AS VARCHAR), 'None') || ')' AS heading
  FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u),
entries AS (
  SELECT g.assignment_id, g.asset_id, g.user_id, g.rubric_id, w.criterion_id, w.points, w.comment
  FROM given g JOIN wins w USING (assessment_id)),
heads AS (
  SELECT w.assignment_id, w.asset_id, w.user_id, c.pos, c.criterion_id, c.heading FROM work w JOIN crit c USING (rubric_id)
  UNION ALL
  SELECT DISTINCT e.assignment_id, e.asset_id, e.user_id, NULL, e.criterion_id, e.criterion_id
  FROM entries e ANTI JOIN crit c ON c.rubric_id = e.rubric_id AND c.criterion_id = e.criterion_id),
cells AS (
  SELECT h.*, coalesce(list(e.points ORDER BY e.points) FILTER (e.points IS NOT NULL), []) AS points,
         coalesce(list(e.comment ORDER BY e.comment) FILTER (e.comment IS NOT NULL), []) AS comments
  FROM heads h LEFT JOIN entries e
    ON e.assignment_id = h.assignment_id AND e.asset_id = h.asset_id AND e.user_id = h.user_id AND e.criterion_id = h.criterion_id
  GROUP BY ALL),
lists AS (
  SELECT assignment_id, asset_id, user_id,
         list(row(criterion_id, heading, points, comments) ORDER BY pos NULLS LAST, criterion_id) AS criteria
  FROM cells GROUP BY ALL),
totals AS (
  SELECT assignment_id, asset_id, user_id, list(total_score ORDER BY total_score) AS totals
  FROM given WHERE total_score IS NOT NULL GROUP BY ALL),
texts AS (
  SELECT assignment_id, asset_id, user_id, list(comment ORDER BY comment) AS texts FROM said GROUP BY ALL)
SELECT w.course_id, w.assignment_id, w.asset_id AS submission_id, w.user_id, coalesce(t.totals, []) AS totals,
       coalesce(l.criteria, []) AS criteria, coalesce(x.texts, []) AS submission_comments
FROM work w LEFT JOIN totals t USING (assignment_id, asset_id, user_id)
LEFT JOIN lists l USING (assignment_id, asset_id, user_id) LEFT JOIN texts x USING (assignment_id, asset_id, user_id)
