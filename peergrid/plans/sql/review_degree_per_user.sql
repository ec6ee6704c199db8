, roles AS (
  SELECT assessor_id AS user_id, 1 AS g, CASE WHEN workflow_state = 'completed' THEN 1 ELSE 0 END AS gc, 0 AS r, 0 AS rc,
         course_id, assignment_id FROM cur WHERE assessor_id IS NOT NULL
  UNION ALL
  SELECT user_id, 0, 0, 1, CASE WHEN workflow_state = 'completed' THEN 1 ELSE 0 END, course_id, assignment_id
  FROM cur WHERE user_id IS NOT NULL)
SELECT user_id, sum(g)::BIGINT AS given, sum(gc)::BIGINT AS given_completed, sum(r)::BIGINT AS received,
       sum(rc)::BIGINT AS received_completed, count(DISTINCT course_id) AS n_courses, count(DISTINCT assignment_id) AS n_assignments
FROM roles GROUP BY ALL
