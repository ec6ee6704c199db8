, a AS (
  SELECT x.course_id, x.id AS assignment_id, x.rubric_settings.id AS rid,
         EXISTS (SELECT 1 FROM courses c WHERE c.id = x.course_id) AS has_course,
         EXISTS (SELECT 1 FROM roster s WHERE s.course_id = x.course_id) AS has_students,
         EXISTS (SELECT 1 FROM cur c WHERE c.assignment_id = x.id) AS has_reviews,
         EXISTS (SELECT 1 FROM rubrics r WHERE r.id = x.rubric_settings.id) AS has_rubric,
         EXISTS (SELECT 1 FROM ra WHERE ra.rubric_id = x.rubric_settings.id) AS has_assessments
  FROM assignments x)
SELECT course_id, assignment_id, 'unknown_course' AS issue, 'error' AS severity FROM a WHERE NOT has_course
UNION ALL SELECT course_id, assignment_id, 'no_students', 'error' FROM a WHERE NOT has_students
UNION ALL SELECT course_id, assignment_id, 'no_reviews', 'error' FROM a WHERE NOT has_reviews
UNION ALL SELECT course_id, assignment_id, 'no_rubric', 'warning' FROM a WHERE rid IS NULL
UNION ALL SELECT course_id, assignment_id, 'missing_rubric', 'warning' FROM a WHERE rid IS NOT NULL AND NOT has_rubric
UNION ALL SELECT course_id, assignment_id, 'no_assessments', 'warning' FROM a WHERE has_rubric AND NOT has_assessments
