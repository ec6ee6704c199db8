SELECT r.course_id, c.name AS course_name, count(DISTINCT r.assignment_id) AS n_assignments,
       (SELECT count(*) FROM roster s WHERE s.course_id = r.course_id) AS n_students,
       count(*) AS n_assigned, count(*) FILTER (WHERE r.workflow_state = 'completed') AS n_completed,
       (count(*) FILTER (WHERE r.workflow_state = 'completed'))::DOUBLE / count(*) AS completion_rate
FROM cur r LEFT JOIN courses c ON c.id = r.course_id
GROUP BY r.course_id, c.name
