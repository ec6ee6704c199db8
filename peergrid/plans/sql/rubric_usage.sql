SELECT r.id AS rubric_id, r.title, CAST(len(r.data) AS INTEGER) AS n_criteria,
       (SELECT count(*) FROM assignments a WHERE a.rubric_settings.id = r.id) AS n_assignments,
       (SELECT count(DISTINCT a.course_id) FROM assignments a WHERE a.rubric_settings.id = r.id) AS n_courses,
       (SELECT count(*) FROM ra WHERE ra.rubric_id = r.id AND ra.assessment_type = 'peer_review') AS n_peer,
       (SELECT count(*) FROM ra WHERE ra.rubric_id = r.id AND ra.assessment_type = 'grading') AS n_grading,
       (SELECT count(*) FROM ra WHERE ra.rubric_id = r.id AND ra.assessment_type IS DISTINCT FROM 'peer_review'
          AND ra.assessment_type IS DISTINCT FROM 'grading') AS n_other
FROM rubrics r
