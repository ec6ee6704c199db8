, q AS (
  SELECT assignment_id FROM rrows GROUP BY assignment_id
  HAVING NOT bool_or(rubric_id IS NOT NULL AND assessment_id IS NOT NULL))
SELECT c.course_id, c.assignment_id, c.id AS review_id, c.user_id, c.assessor_id, c.workflow_state AS state,
       CASE WHEN a.id IS NULL THEN 'User Not Found' ELSE a.name END AS assessor,
       CASE WHEN b.id IS NULL THEN 'User Not Found' ELSE b.name END AS assessee
FROM cur c
LEFT JOIN roster a ON a.course_id = c.course_id AND a.id = c.assessor_id
LEFT JOIN roster b ON b.course_id = c.course_id AND b.id = c.user_id
WHERE c.assignment_id IN (SELECT assignment_id FROM q)
