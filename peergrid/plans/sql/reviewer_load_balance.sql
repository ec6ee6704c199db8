, loads AS (
  SELECT course_id, assignment_id, assessor_id, count(*) AS load
  FROM cur WHERE assessor_id IS NOT NULL GROUP BY ALL),
med AS (
  SELECT course_id, assignment_id, quantile_disc(load, 0.5) AS m FROM loads GROUP BY ALL)
SELECT l.course_id, l.assignment_id, count(*) AS n_assessors, min(load) AS min_load, max(load) AS max_load,
       avg(load) AS mean_load, count(*) FILTER (WHERE load > m.m + 1) AS n_over_assigned
FROM loads l JOIN med m USING (course_id, assignment_id)
GROUP BY l.course_id, l.assignment_id
