, obs AS (
  SELECT course_id, assignment_id, asset_id, assessor_id, total_score AS x, points_possible, row_number() OVER () AS k
  FROM rrows WHERE assessment_id IS NOT NULL AND total_score IS NOT NULL),
p AS (
  SELECT a.course_id, a.assignment_id, a.asset_id, abs(a.x - b.x) AS gap, a.points_possible
  FROM obs a JOIN obs b ON a.asset_id = b.asset_id AND a.k < b.k AND a.assessor_id <> b.assessor_id)
SELECT course_id, assignment_id, count(DISTINCT asset_id) AS n_submissions, count(*) AS n_pairs,
       avg(gap) AS mean_abs_gap,
       CASE WHEN max(points_possible) <> 0 THEN avg(gap) / max(points_possible) END AS mean_abs_gap_pct
FROM p GROUP BY ALL
