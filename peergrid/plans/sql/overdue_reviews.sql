, snap AS (SELECT max(updated_at) AS as_of FROM peer_reviews)
SELECT c.course_id, c.assignment_id, c.id AS review_id, c.assessor_id, c.user_id, a.due_at,
       CAST(floor((epoch_us(snap.as_of) - epoch_us(a.due_at + INTERVAL 7 DAY)) / 86400000000.0) AS BIGINT) AS days_overdue
FROM cur c JOIN assignments a ON a.id = c.assignment_id, snap
WHERE c.workflow_state IS DISTINCT FROM 'completed' AND a.due_at IS NOT NULL AND a.due_at + INTERVAL 7 DAY < snap.as_of
