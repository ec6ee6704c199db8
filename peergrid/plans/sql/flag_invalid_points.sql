, items AS (
  SELECT ra.id AS assessment_id, trim(u.it.points, E' \t\r\n') AS tok
  FROM ra, (SELECT unnest(ra.data) AS it) u),
st AS (
  SELECT assessment_id,
         CASE WHEN regexp_full_match(coalesce(tok, ''), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'ok'
              WHEN tok = 'NaN' THEN 'nan' ELSE 'invalid' END AS s
  FROM items),
c AS (
  SELECT assessment_id, count(*) FILTER (WHERE s = 'invalid') AS n_invalid, count(*) FILTER (WHERE s = 'nan') AS n_nan
  FROM st GROUP BY ALL)
SELECT ra.id AS assessment_id, ra.rubric_id, ra.assessor_id, ra.artifact_id, c.n_invalid, c.n_nan,
       CAST(len(ra.data) AS BIGINT) AS n_items
FROM ra JOIN c ON c.assessment_id = ra.id WHERE c.n_invalid > 0
