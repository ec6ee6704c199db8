, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, u.pos AS item_pos, u.it.criterion_id AS criterion_id,
         trim(u.it.points, E' \t\r\n') AS tok, u.it.comments AS comment
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u),
wins AS (
  SELECT assessment_id, rubric_id, criterion_id, comment,
         CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(tok AS DOUBLE) END AS points
  FROM items WHERE criterion_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY assessment_id, criterion_id ORDER BY item_pos DESC) = 1),
crit AS (
  SELECT r.id AS rubric_id, u.pos, u.c.id AS criterion_id,
         coalesce(u.c.description, 'None') || ' (' || coalesce(CAST(u.c.points AS VARCHAR), 'None') || ')' AS heading
  FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u),
cells AS (
  SELECT ra.id AS assessment_id, c.pos, c.criterion_id, c.heading, w.points, w.comment
  FROM ra JOIN crit c USING (rubric_id)
  LEFT JOIN wins w ON w.assessment_id = ra.id AND w.criterion_id = c.criterion_id
  UNION ALL
  SELECT w.assessment_id, NULL, w.criterion_id, w.criterion_id, w.points, w.comment
  FROM wins w ANTI JOIN crit c ON c.rubric_id = w.rubric_id AND c.criterion_id = w.criterion_id),
lists AS (
  SELECT assessment_id, list(row(criterion_id, heading, points, comment) ORDER BY pos NULLS LAST, criterion_id) AS criteria
  FROM cells GROUP BY assessment_id),
said AS (
  SELECT r.id AS review_id, list(u.c.comment ORDER BY u.pos) AS submission_comments
  FROM cur r JOIN submissions s ON s.id = r.asset_id AND s.user_id = r.user_id,
       (SELECT unnest(s.submission_comments) AS c, generate_subscripts(s.submission_comments, 1) AS pos) u
  WHERE u.c.author_id = r.assessor_id GROUP BY r.id)
SELECT r.course_id, r.assignment_id, r.id AS review_id, r.assessment_id, r.user_id, r.assessor_id,
       r.workflow_state AS state,
       CASE WHEN a.id IS NULL THEN 'User Not Found' ELSE a.name END AS assessor,
       CASE WHEN b.id IS NULL THEN 'User Not Found' ELSE b.name END AS assessee,
       r.total_score, CASE WHEN r.assessment_id IS NOT NULL THEN coalesce(l.criteria, []) END AS criteria,
       said.submission_comments
FROM rrows r
LEFT JOIN roster a ON a.course_id = r.course_id AND a.id = r.assessor_id
LEFT JOIN roster b ON b.course_id = r.course_id AND b.id = r.user_id
LEFT JOIN lists l ON l.assessment_id = r.assessment_id
LEFT JOIN said ON said.review_id = r.id
