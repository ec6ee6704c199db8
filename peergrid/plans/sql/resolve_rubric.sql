, ar AS (
  SELECT a.course_id, a.id AS assignment_id, r.id AS rubric_id,
         CASE WHEN a.rubric_settings IS NULL OR a.rubric_settings.id IS NULL THEN 'none'
              WHEN r.id IS NULL THEN 'missing' ELSE 'ok' END AS status,
         r.points_possible, CAST(len(r.data) AS INTEGER) AS n_criteria
  FROM assignments a LEFT JOIN rubrics r ON r.id = a.rubric_settings.id)
SELECT course_id, assignment_id, rubric_id, status, points_possible, n_criteria,
       CASE WHEN rubric_id IS NOT NULL THEN count(*) OVER (PARTITION BY rubric_id) END AS shared
FROM ar
