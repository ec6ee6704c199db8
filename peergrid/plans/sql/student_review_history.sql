, per AS (
  SELECT course_id, assignment_id, assessor_id AS user_id, count(*) AS n,
         count(*) FILTER (WHERE workflow_state = 'completed') AS d
  FROM cur WHERE assessor_id IS NOT NULL GROUP BY ALL),
g AS (
  SELECT course_id, user_id, count(*) AS owed, sum(n) AS n, sum(d) AS d, count(*) FILTER (WHERE n = d) AS all_done
  FROM per GROUP BY ALL),
rec AS (SELECT course_id, user_id, count(*) AS received FROM cur GROUP BY ALL)
SELECT s.course_id, s.id AS user_id, s.name, coalesce(g.owed, 0)::BIGINT AS n_assignments_owed,
       coalesce(g.n, 0)::BIGINT AS n_assigned, coalesce(g.d, 0)::BIGINT AS n_completed,
       coalesce(g.all_done, 0)::BIGINT AS n_assignments_all_done, coalesce(rec.received, 0)::BIGINT AS received
FROM roster s LEFT JOIN g ON g.course_id = s.course_id AND g.user_id = s.id
LEFT JOIN rec ON rec.course_id = s.course_id AND rec.user_id = s.id
