SELECT course_id, assignment_id, id AS review_id, assessor_id, user_id, count(DISTINCT assessment_id) AS n_assessments,
       list(total_score ORDER BY assessment_seq, assessment_id) AS scores
FROM rrows WHERE assessment_id IS NOT NULL
GROUP BY course_id, assignment_id, id, assessor_id, user_id
HAVING count(DISTINCT assessment_id) >= 2
