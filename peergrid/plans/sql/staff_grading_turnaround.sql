, first_grades AS (
  SELECT s.course_id, s.assignment_id, s.id, s.submitted_at, min(g.graded_at) AS first_at
  FROM submissions s LEFT JOIN grade_entries g
    ON g.submission_id = s.id AND g.score IS NOT NULL AND g.graded_at >= s.submitted_at
  WHERE s.submitted_at IS NOT NULL GROUP BY ALL),
timed AS (
  SELECT *, (epoch_us(first_at) - epoch_us(submitted_at)) / 3600000000.0 AS hours,
         first_at IS NOT NULL AND EXISTS (
           SELECT 1 FROM cur WHERE cur.asset_id = f.id
             AND (cur.workflow_state IS DISTINCT FROM 'completed' OR cur.updated_at > f.first_at)) AS early
  FROM first_grades f)
SELECT course_id, assignment_id, count(*) AS n_submitted, count(first_at) AS n_graded, avg(hours) AS mean_hours,
       quantile_disc(hours, 0.5) AS median_hours, count(*) FILTER (early) AS n_before_reviews
FROM timed GROUP BY ALL
