, span AS (
  SELECT course_id, assignment_id, count(*) AS total,
         min(CAST(timezone('UTC', created_at) AS DATE)) AS d0,
         max(CASE WHEN workflow_state = 'completed' THEN CAST(timezone('UTC', updated_at) AS DATE) END) AS d1
  FROM cur GROUP BY ALL),
days AS (
  SELECT s.course_id, s.assignment_id, s.total, CAST(d.day AS DATE) AS day
  FROM span s, generate_series(CAST(s.d0 AS TIMESTAMP), CAST(s.d1 AS TIMESTAMP), INTERVAL 1 DAY) AS d(day)
  WHERE s.d1 IS NOT NULL)
SELECT d.course_id, d.assignment_id, d.day,
       (SELECT count(*) FROM cur c WHERE c.assignment_id = d.assignment_id AND c.course_id = d.course_id
          AND c.workflow_state = 'completed' AND CAST(timezone('UTC', c.updated_at) AS DATE) <= d.day) AS completed_to_date,
       d.total,
       (SELECT count(*) FROM cur c WHERE c.assignment_id = d.assignment_id AND c.course_id = d.course_id
          AND c.workflow_state = 'completed' AND CAST(timezone('UTC', c.updated_at) AS DATE) <= d.day)::DOUBLE / d.total AS share
FROM days d
