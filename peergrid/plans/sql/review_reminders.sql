, snap AS (SELECT max(updated_at) AS as_of FROM peer_reviews),
o AS (
  SELECT c.course_id, c.assessor_id, c.assignment_id, a.due_at
  FROM cur c LEFT JOIN assignments a ON a.id = c.assignment_id
  WHERE c.workflow_state IS DISTINCT FROM 'completed' AND c.assessor_id IS NOT NULL),
per AS (
  SELECT o.course_id, o.assessor_id, count(*) AS n_open, count(DISTINCT o.assignment_id) AS n_open_assignments,
         count(*) FILTER (WHERE o.due_at < snap.as_of) AS n_past_due,
         min(o.due_at) FILTER (WHERE o.due_at >= snap.as_of) AS next_due_at
  FROM o, snap GROUP BY o.course_id, o.assessor_id)
SELECT p.course_id, p.assessor_id, CASE WHEN s.id IS NULL THEN 'User Not Found' ELSE s.name END AS name,
       p.n_open, p.n_open_assignments, p.n_past_due, p.next_due_at
FROM per p LEFT JOIN roster s ON s.course_id = p.course_id AND s.id = p.assessor_id
