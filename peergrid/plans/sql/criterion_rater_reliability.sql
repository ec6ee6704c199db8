, latest AS (
  SELECT * FROM ra WHERE assessment_type = 'peer_review' AND assessor_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY rubric_id, artifact_id, assessor_id ORDER BY assessment_seq DESC) = 1),
items AS (
  SELECT l.rubric_id, l.artifact_id, l.id, i, l.data[i].criterion_id AS criterion_id, trim(l.data[i].points, E' \t\r\n') AS tok
  FROM latest l, generate_series(1, len(l.data)) AS g(i)),
last_items AS (SELECT * FROM items QUALIFY row_number() OVER (PARTITION BY id, criterion_id ORDER BY i DESC) = 1),
v AS (
  SELECT rubric_id, artifact_id, criterion_id, id, CAST(tok AS DOUBLE) AS v, count(*) OVER (PARTITION BY rubric_id, artifact_id, criterion_id) AS m
  FROM last_items WHERE regexp_full_match(tok, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
kept AS (SELECT * FROM v WHERE m > 1),
within AS (
  SELECT a.rubric_id, a.criterion_id, sum((a.v - b.v) ** 2 / (a.m - 1)) AS d
  FROM kept a JOIN kept b USING (rubric_id, artifact_id, criterion_id) GROUP BY ALL),
total AS (
  SELECT rubric_id, criterion_id, count(DISTINCT artifact_id) AS subs, count(*) AS n, var_samp(v) * 2 AS e, min(v) = max(v) AS flat
  FROM kept GROUP BY ALL)
SELECT r.id AS rubric_id, CAST(p - 1 AS INT) AS criterion_pos, r.data[p].id AS criterion_id,
       coalesce(t.subs, 0) AS n_submissions, coalesce(t.n, 0) AS n_values,
       CASE WHEN NOT t.flat THEN 1 - w.d / t.n / t.e END AS alpha
FROM rubrics r CROSS JOIN generate_series(1, len(r.data)) AS g(p)
LEFT JOIN total t ON t.rubric_id = r.id AND t.criterion_id = r.data[p].id
LEFT JOIN within w ON w.rubric_id = r.id AND w.criterion_id = r.data[p].id
