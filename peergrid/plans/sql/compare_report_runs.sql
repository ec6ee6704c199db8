, old_reviews AS (
  SELECT * FROM peer_reviews WHERE updated_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, review_seq DESC) = 1),
old_rows AS (
  SELECT r.id, r.workflow_state AS state, list(ra.score ORDER BY ra.assessment_seq) FILTER (ra.id IS NOT NULL) AS scores
  FROM old_reviews r LEFT JOIN arub ar ON ar.assignment_id = r.assignment_id
  LEFT JOIN ra ON ra.rubric_id = ar.rubric_id AND ra.assessor_id = r.assessor_id AND ra.artifact_id = r.asset_id
    AND ra.created_at <= TIMESTAMPTZ '2026-04-01 00:00:00+00' GROUP BY ALL),
new_rows AS (
  SELECT course_id, assignment_id, id, workflow_state AS state,
         list(total_score ORDER BY assessment_seq) FILTER (assessment_id IS NOT NULL) AS scores
  FROM rrows GROUP BY ALL)
SELECT n.course_id, n.assignment_id, n.id AS review_id, CASE WHEN o.id IS NULL THEN 'new' ELSE 'changed' END AS change,
       o.state AS state_before, n.state AS state_after,
       CASE WHEN o.id IS NOT NULL THEN coalesce(o.scores, []) END AS scores_before, coalesce(n.scores, []) AS scores_after
FROM new_rows n LEFT JOIN old_rows o ON o.id = n.id
WHERE o.id IS NULL OR o.state IS DISTINCT FROM n.state OR coalesce(o.scores, []) IS DISTINCT FROM coalesce(n.scores, [])
