SELECT course_id, assignment_id, id AS review_id, user_id, workflow_state
FROM cur WHERE assessor_id = user_id
