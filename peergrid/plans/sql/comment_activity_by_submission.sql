, c AS (
  SELECT s.course_id, s.assignment_id, s.id AS submission_id, s.user_id, u.c.author_id AS author_id, u.c.created_at AS created_at
  FROM submissions s, (SELECT unnest(s.submission_comments) AS c) u),
t AS (
  SELECT c.*, EXISTS (SELECT 1 FROM cur r WHERE r.asset_id = c.submission_id AND r.assessor_id = c.author_id) AS by_rev
  FROM c)
SELECT course_id, assignment_id, submission_id, user_id, count(*) AS n_comments,
       count(*) FILTER (WHERE by_rev) AS by_reviewers,
       count(*) FILTER (WHERE NOT by_rev AND author_id = user_id) AS by_owner,
       count(*) FILTER (WHERE NOT by_rev AND author_id IS DISTINCT FROM user_id) AS by_others,
       min(created_at) AS first_comment_at, max(created_at) AS last_comment_at
FROM t GROUP BY ALL
