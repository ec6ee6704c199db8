SELECT course_id, CAST(timezone('UTC', updated_at) AS DATE) AS day, count(*) AS n_completed,
       count(DISTINCT assessor_id) AS n_assessors
FROM cur WHERE workflow_state = 'completed' GROUP BY ALL
