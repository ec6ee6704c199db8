SELECT c.course_id, c.assignment_id, a.name AS assignment_name, count(*) AS n_assigned,
       count(*) FILTER (WHERE workflow_state = 'completed') AS n_completed,
       count(*) FILTER (WHERE workflow_state IS NULL) AS n_null_state,
       count(DISTINCT assessor_id) AS n_assessors,
       (count(*) FILTER (WHERE workflow_state = 'completed'))::DOUBLE / count(*) AS completion_rate
FROM cur c LEFT JOIN assignments a ON a.id = c.assignment_id
GROUP BY c.course_id, c.assignment_id, a.name
