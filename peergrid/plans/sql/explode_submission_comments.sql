SELECT s.course_id, s.assignment_id, s.id AS submission_id, s.user_id, CAST(u.pos - 1 AS INTEGER) AS comment_pos,
       u.c.id AS comment_id, u.c.author_id AS author_id, u.c.author_name AS author_name, u.c.comment AS comment,
       u.c.created_at AS created_at,
       CASE WHEN u.c.author_id IS NULL THEN NULL WHEN u.c.author_id = s.user_id THEN 'owner' ELSE 'other' END AS author_role
FROM submissions s, (SELECT unnest(s.submission_comments) AS c, generate_subscripts(s.submission_comments, 1) AS pos) u
