SELECT s.course_id, s.assignment_id, s.id AS submission_id, s.user_id,
       (SELECT count(*) FROM cur c WHERE c.asset_id = s.id) AS n_assigned
FROM submissions s
WHERE s.workflow_state IS DISTINCT FROM 'unsubmitted'
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.asset_id = s.id AND c.workflow_state = 'completed')
