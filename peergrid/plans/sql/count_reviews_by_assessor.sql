SELECT course_id, assignment_id, assessor_id, count(*) AS num_assigned,
       count(*) FILTER (WHERE workflow_state = 'completed') AS num_completed
FROM cur WHERE assessor_id IS NOT NULL
GROUP BY ALL
