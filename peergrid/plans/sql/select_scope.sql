, first AS (SELECT arg_min(course_id, id) AS course_id, min(id) AS assignment_id FROM assignments)
SELECT a.course_id, c.name AS course_name, a.id AS assignment_id, a.name AS assignment_name,
       (SELECT count(*) FROM roster s WHERE s.course_id = a.course_id) AS n_students,
       (SELECT count(*) FROM cur r WHERE r.assignment_id = a.id) AS n_reviews,
       (SELECT count(*) FROM cur r WHERE r.assignment_id = a.id AND r.workflow_state = 'completed') AS n_completed
FROM assignments a JOIN first f ON f.assignment_id = a.id AND f.course_id = a.course_id
LEFT JOIN courses c ON c.id = a.course_id
