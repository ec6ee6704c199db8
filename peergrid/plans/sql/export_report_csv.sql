, cm AS (
  SELECT c.id AS review_id, list(x.comment ORDER BY x.pos) AS comments
  FROM cur c JOIN submissions s ON s.id = c.asset_id AND s.user_id = c.user_id,
       (SELECT unnest(s.submission_comments) AS x0, generate_subscripts(s.submission_comments, 1) AS pos) u0,
       (SELECT u0.x0.author_id AS author_id, u0.x0.comment AS comment, u0.pos AS pos) x
  WHERE x.author_id = c.assessor_id
  GROUP BY c.id)
SELECT c.course_id, c.assignment_id, c.id AS review_id, c.assessor_id, c.user_id,
       CASE WHEN cm.comments IS NOT NULL THEN to_json(cm.comments)::VARCHAR END AS comments_json
FROM cur c LEFT JOIN cm ON cm.review_id = c.id
