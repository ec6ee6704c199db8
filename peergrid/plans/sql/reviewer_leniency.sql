, obs AS (
  SELECT course_id, assignment_id, asset_id, assessor_id, total_score AS x
  FROM rrows WHERE assessment_id IS NOT NULL AND total_score IS NOT NULL),
dev AS (
  SELECT o.course_id, o.assignment_id, o.assessor_id,
         o.x - (SELECT avg(p.x) FROM obs p WHERE p.asset_id = o.asset_id AND p.assessor_id <> o.assessor_id) AS d
  FROM obs o)
SELECT course_id, assignment_id, assessor_id, count(*) AS n, avg(d) AS mean_deviation, avg(abs(d)) AS mean_abs_deviation
FROM dev WHERE d IS NOT NULL GROUP BY ALL
