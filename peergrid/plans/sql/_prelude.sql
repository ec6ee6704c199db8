-- Shared readings of the exports: current reviews, roster students,
-- distinct assessments, each assignment's rubric and the report rows.
cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, review_seq DESC) AS rn
    FROM peer_reviews) WHERE rn = 1),
roster AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY course_id, id ORDER BY roster_seq) AS rn
    FROM users WHERE enrollment_type = 'student') WHERE rn = 1),
ra AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY assessment_seq) AS rn
    FROM rubric_assessments) WHERE rn = 1),
arub AS (
  SELECT a.id AS assignment_id, a.course_id, r.id AS rubric_id, r.points_possible
  FROM assignments a LEFT JOIN rubrics r ON r.id = a.rubric_settings.id),
rr AS (
  SELECT c.*, ar.rubric_id, ar.points_possible
  FROM cur c LEFT JOIN arub ar ON ar.assignment_id = c.assignment_id),
rrows AS (
  SELECT rr.*, ra.id AS assessment_id, ra.assessment_seq, ra.score AS total_score, ra.data AS items
  FROM rr LEFT JOIN ra
    ON ra.rubric_id = rr.rubric_id AND ra.assessor_id = rr.assessor_id AND ra.artifact_id = rr.asset_id)
