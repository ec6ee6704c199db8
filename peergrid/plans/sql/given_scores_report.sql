SELECT course_id, assignment_id, id AS submission_id, user_id, "user".name AS name, score,
       workflow_state AS grading_workflow_state
FROM submissions
