, firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, id ORDER BY roster_seq) AS rn FROM users) WHERE rn = 1),
roles AS (
  SELECT course_id, assignment_id, id AS review_id, 'assessor' AS role, assessor_id AS user_id FROM cur WHERE assessor_id IS NOT NULL
  UNION ALL
  SELECT course_id, assignment_id, id AS review_id, 'assessee' AS role, user_id FROM cur WHERE user_id IS NOT NULL)
SELECT r.course_id, r.assignment_id, r.review_id, r.role, r.user_id, f.enrollment_type
FROM roles r LEFT JOIN firsts f ON f.course_id = r.course_id AND f.id = r.user_id
WHERE NOT EXISTS (SELECT 1 FROM roster s WHERE s.course_id = r.course_id AND s.id = r.user_id)
