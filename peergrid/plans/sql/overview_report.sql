, scopes AS (SELECT DISTINCT course_id, assignment_id FROM cur),
wl AS (
  SELECT course_id, assignment_id, assessor_id AS user_id, count(*) AS n,
         count(*) FILTER (WHERE workflow_state = 'completed') AS d
  FROM cur WHERE assessor_id IS NOT NULL GROUP BY ALL),
rec AS (
  SELECT course_id, assignment_id, user_id,
         list(total_score ORDER BY review_seq, assessment_seq NULLS FIRST, assessment_id NULLS FIRST) AS review_scores
  FROM rrows WHERE rubric_id IN (SELECT rubric_id FROM ra) GROUP BY ALL)
SELECT s.course_id, s.assignment_id, r.id AS user_id, r.name,
       coalesce(wl.n, 0) AS num_assigned, coalesce(wl.d, 0) AS num_completed,
       coalesce(rec.review_scores, []::DOUBLE[]) AS review_scores
FROM scopes s JOIN roster r ON r.course_id = s.course_id
LEFT JOIN wl ON wl.course_id = s.course_id AND wl.assignment_id = s.assignment_id AND wl.user_id = r.id
LEFT JOIN rec ON rec.course_id = s.course_id AND rec.assignment_id = s.assignment_id AND rec.user_id = r.id
