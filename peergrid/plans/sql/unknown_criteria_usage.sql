, items AS (
  SELECT ra.id AS assessment_id, ra.rubric_id, u.it.criterion_id AS criterion_id
  FROM ra, (SELECT unnest(ra.data) AS it) u),
crit AS (
  SELECT DISTINCT r.id AS rubric_id, u.c.id AS criterion_id
  FROM rubrics r, (SELECT unnest(r.data) AS c) u)
SELECT i.rubric_id, i.criterion_id, count(*) AS n_items, count(DISTINCT i.assessment_id) AS n_assessments
FROM items i
WHERE NOT EXISTS (SELECT 1 FROM crit c WHERE c.rubric_id = i.rubric_id AND c.criterion_id = i.criterion_id)
GROUP BY ALL
