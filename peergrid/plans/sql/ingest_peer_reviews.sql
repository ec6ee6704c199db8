SELECT c.id, c.course_id, c.assignment_id, c.review_seq, c.user_id, c.assessor_id, c.asset_id, c.workflow_state,
       c.updated_at, (SELECT count(DISTINCT p.review_seq) FROM peer_reviews p WHERE p.id = c.id) AS versions
FROM cur c
