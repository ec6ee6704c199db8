, d AS (
  SELECT course_id, assignment_id,
         (epoch_us(updated_at) - epoch_us(created_at)) / 3600000000.0 AS hours
  FROM cur WHERE workflow_state = 'completed')
SELECT course_id, assignment_id, count(*) AS n, avg(hours) AS mean_hours,
       quantile_disc(hours, 0.5) AS median_hours, max(hours) AS max_hours
FROM d GROUP BY ALL
