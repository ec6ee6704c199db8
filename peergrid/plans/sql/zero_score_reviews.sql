, z AS (SELECT * FROM rrows WHERE assessment_id IS NOT NULL AND total_score = 0),
it AS (
  SELECT z.id, z.assessment_id, trim(u.x.points) AS tok
  FROM z, (SELECT unnest(z.items) AS x) u),
st AS (
  SELECT id, assessment_id,
         count(*) FILTER (WHERE regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')) AS n_ok,
         count(*) FILTER (WHERE regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')
                          AND TRY_CAST(tok AS DOUBLE) = 0) AS n_zero
  FROM it GROUP BY ALL)
SELECT z.course_id, z.assignment_id, z.id AS review_id, z.assessment_id, z.assessor_id, z.user_id, z.workflow_state,
       CAST(len(z.items) AS BIGINT) AS n_items, coalesce(st.n_ok > 0 AND st.n_ok = st.n_zero, false) AS all_items_zero
FROM z LEFT JOIN st ON st.id = z.id AND st.assessment_id = z.assessment_id
