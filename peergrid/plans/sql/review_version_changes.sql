, recs AS (SELECT DISTINCT * FROM peer_reviews),
agg AS (
  SELECT id, count(DISTINCT review_seq) AS n_versions,
         arg_min_null(workflow_state, (updated_at, review_seq)) AS first_state,
         arg_max_null(workflow_state, (updated_at, review_seq)) AS current_state,
         arg_max(course_id, (updated_at, review_seq)) AS course_id,
         arg_max(assignment_id, (updated_at, review_seq)) AS assignment_id,
         (epoch_us(max(updated_at)) - epoch_us(min(updated_at))) / 3600000000.0 AS hours_between
  FROM recs GROUP BY id)
SELECT id AS review_id, course_id, assignment_id, n_versions, first_state, current_state, hours_between
FROM agg WHERE n_versions >= 2
