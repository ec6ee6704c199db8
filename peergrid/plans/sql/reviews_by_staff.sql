, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, id ORDER BY roster_seq) AS rn FROM users) WHERE rn = 1)
SELECT c.course_id, c.assignment_id, c.id AS review_id, c.assessor_id, f.enrollment_type, c.workflow_state
FROM cur c JOIN firsts f ON f.course_id = c.course_id AND f.id = c.assessor_id
WHERE f.enrollment_type <> 'student'
