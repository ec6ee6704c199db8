, ar AS (
  SELECT a.course_id, a.id AS assignment_id,
         CASE WHEN a.rubric_settings IS NULL OR a.rubric_settings.id IS NULL THEN 'none'
              WHEN r.id IS NULL THEN 'missing' ELSE 'ok' END AS status,
         a.rubric_settings.id AS rid, r.id AS rubric_id
  FROM assignments a LEFT JOIN rubrics r ON r.id = a.rubric_settings.id),
issues AS (
  SELECT ar.assignment_id,
         (CASE WHEN NOT EXISTS (SELECT 1 FROM courses c WHERE c.id = ar.course_id) THEN 1 ELSE 0 END)
       + (CASE WHEN NOT EXISTS (SELECT 1 FROM roster s WHERE s.course_id = ar.course_id) THEN 1 ELSE 0 END)
       + (CASE WHEN NOT EXISTS (SELECT 1 FROM cur c WHERE c.assignment_id = ar.assignment_id) THEN 1 ELSE 0 END)
       + (CASE WHEN ar.status IN ('none', 'missing') THEN 1 ELSE 0 END)
       + (CASE WHEN ar.status = 'ok' AND NOT EXISTS (SELECT 1 FROM ra WHERE ra.rubric_id = ar.rubric_id) THEN 1 ELSE 0 END) AS n
  FROM ar),
pr AS (
  SELECT assignment_id, id, max(CASE WHEN workflow_state = 'completed' THEN 1 ELSE 0 END) AS done,
         max(CASE WHEN assessment_id IS NOT NULL THEN 1 ELSE 0 END) AS scored
  FROM rrows GROUP BY ALL),
pa AS (
  SELECT assignment_id, count(*) AS n_reviews, sum(done) AS n_completed, sum(scored) AS n_scored FROM pr GROUP BY ALL),
ms AS (SELECT assignment_id, avg(total_score) AS mean_score FROM rrows WHERE assessment_id IS NOT NULL GROUP BY ALL)
SELECT ar.course_id, ar.assignment_id, ar.status AS rubric_status,
       (SELECT count(*) FROM roster s WHERE s.course_id = ar.course_id) AS n_students,
       coalesce(pa.n_reviews, 0) AS n_reviews, coalesce(pa.n_completed, 0)::BIGINT AS n_completed,
       coalesce(pa.n_scored, 0)::BIGINT AS n_scored, ms.mean_score, CAST(i.n AS BIGINT) AS n_issues
FROM ar LEFT JOIN pa ON pa.assignment_id = ar.assignment_id LEFT JOIN ms ON ms.assignment_id = ar.assignment_id
LEFT JOIN issues i ON i.assignment_id = ar.assignment_id
