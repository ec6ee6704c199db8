SELECT ra.id AS assessment_id, ra.rubric_id, ra.assessor_id, ra.artifact_id, ra.score
FROM ra WHERE ra.assessment_type = 'peer_review'
  AND NOT EXISTS (SELECT 1 FROM rrows r WHERE r.assessment_id = ra.id)
