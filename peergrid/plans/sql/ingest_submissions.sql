SELECT id, course_id, assignment_id, user_id, "user".name AS user_name, score, workflow_state, submitted_at, late,
       CAST(len(submission_comments) AS INTEGER) AS n_comments,
       CAST(len(list_distinct(list_filter(list_transform(submission_comments, lambda c: c.author_id), lambda x: x IS NOT NULL))) AS INTEGER) AS n_comment_authors
FROM submissions
