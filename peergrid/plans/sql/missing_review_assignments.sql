SELECT s.course_id, s.assignment_id, s.id AS submission_id, s.user_id, a.peer_review_count AS required,
       (SELECT count(*) FROM cur c WHERE c.asset_id = s.id) AS n_reviews,
       a.peer_review_count - (SELECT count(*) FROM cur c WHERE c.asset_id = s.id) AS shortfall
FROM submissions s JOIN assignments a ON a.id = s.assignment_id
WHERE s.workflow_state IS DISTINCT FROM 'unsubmitted'
  AND (SELECT count(*) FROM cur c WHERE c.asset_id = s.id) < a.peer_review_count
