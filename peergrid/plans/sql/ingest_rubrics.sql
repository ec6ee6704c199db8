, c AS (
  SELECT r.id, u.c.id AS cid, u.c.description AS descr, u.c.points AS points
  FROM rubrics r, (SELECT unnest(r.data) AS c) u),
s AS (
  SELECT id, coalesce(sum(points), 0.0) AS criteria_sum FROM c GROUP BY id),
di AS (SELECT id, count(*) AS n FROM (SELECT id, cid FROM c WHERE cid IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY id),
dd AS (SELECT id, count(*) AS n FROM (SELECT id, descr FROM c WHERE descr IS NOT NULL GROUP BY ALL HAVING count(*) > 1) GROUP BY id)
SELECT r.id AS rubric_id, r.title, r.points_possible, CAST(len(r.data) AS INTEGER) AS n_criteria,
       coalesce(s.criteria_sum, 0.0) AS criteria_sum,
       coalesce(abs(r.points_possible - coalesce(s.criteria_sum, 0.0)) < 1e-9, false) AS sum_matches,
       CAST(coalesce(di.n, 0) AS INTEGER) AS duplicate_ids, CAST(coalesce(dd.n, 0) AS INTEGER) AS duplicate_descriptions
FROM rubrics r LEFT JOIN s ON s.id = r.id LEFT JOIN di ON di.id = r.id LEFT JOIN dd ON dd.id = r.id
