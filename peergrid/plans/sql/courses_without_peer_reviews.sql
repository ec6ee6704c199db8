SELECT c.id AS course_id, c.name,
       (SELECT count(*) FROM assignments a WHERE a.course_id = c.id) AS n_assignments,
       (SELECT count(*) FROM roster s WHERE s.course_id = c.id) AS n_students
FROM courses c WHERE NOT EXISTS (SELECT 1 FROM cur r WHERE r.course_id = c.id)
