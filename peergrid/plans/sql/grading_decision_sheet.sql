, bad AS (
  SELECT DISTINCT ra.id FROM ra, unnest(ra.data) AS u(it)
  WHERE trim(coalesce(u.it.points, 'null'), E' \t\r\n') <> 'NaN'
    AND NOT regexp_full_match(trim(coalesce(u.it.points, 'null'), E' \t\r\n'), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?')),
given AS (
  SELECT DISTINCT asset_id, assessment_id, total_score, assessment_id IN (SELECT id FROM bad) AS invalid
  FROM rrows WHERE assessment_id IS NOT NULL),
g AS (
  SELECT asset_id, count(total_score) AS n, median(total_score) AS med, min(total_score) AS lo, max(total_score) AS hi,
         count(*) FILTER (total_score = 0) > 0 AS zero, bool_or(invalid) AS invalid
  FROM given GROUP BY ALL),
done AS (SELECT asset_id, count(*) AS n FROM cur WHERE workflow_state = 'completed' GROUP BY ALL)
SELECT s.course_id, s.assignment_id, s.id AS submission_id, s.user_id, coalesce(g.n, 0) AS n_scores,
       CASE WHEN ar.points_possible > 0 THEN g.med / ar.points_possible END AS suggested_pct,
       coalesce(done.n, 0) AS n_completed, s.score AS staff_score,
       list_filter([CASE WHEN g.zero THEN 'zero_score' END,
                    CASE WHEN ar.points_possible > 0 AND (g.hi - g.lo) / ar.points_possible > 0.3 THEN 'inconsistent' END,
                    CASE WHEN coalesce(done.n, 0) < a.peer_review_count THEN 'few_reviews' END,
                    CASE WHEN g.invalid THEN 'invalid_points' END], lambda x: x IS NOT NULL) AS checks
FROM submissions s JOIN assignments a ON a.id = s.assignment_id JOIN arub ar ON ar.assignment_id = a.id
LEFT JOIN g ON g.asset_id = s.id LEFT JOIN done ON done.asset_id = s.id
WHERE s.workflow_state <> 'unsubmitted'
