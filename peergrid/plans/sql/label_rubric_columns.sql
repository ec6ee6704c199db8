, crit AS (
  SELECT r.id AS rubric_id, u.pos AS position, u.c.id AS criterion_id, u.c.description AS d, u.c.points AS p
  FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u),
used AS (
  SELECT DISTINCT ra.rubric_id, u.x.criterion_id AS criterion_id
  FROM ra, (SELECT unnest(ra.data) AS x) u WHERE u.x.criterion_id IS NOT NULL),
unk AS (
  SELECT u.rubric_id, u.criterion_id,
         len(r.data) + row_number() OVER (PARTITION BY u.rubric_id ORDER BY u.criterion_id) AS position
  FROM used u JOIN rubrics r ON r.id = u.rubric_id
  WHERE NOT EXISTS (SELECT 1 FROM crit c WHERE c.rubric_id = u.rubric_id AND c.criterion_id = u.criterion_id)),
rows AS (
  SELECT id AS rubric_id, 'total' AS kind, NULL::VARCHAR AS criterion_id, 0 AS position,
         'Total Score (' || CASE WHEN points_possible IS NULL THEN 'None'
                                 WHEN points_possible = floor(points_possible) THEN CAST(CAST(points_possible AS BIGINT) AS VARCHAR) || '.0'
                                 ELSE CAST(points_possible AS VARCHAR) END || ')' AS heading
  FROM rubrics
  UNION ALL
  SELECT rubric_id, 'points', criterion_id, position,
         coalesce(d, 'None') || ' (' || CASE WHEN p IS NULL THEN 'None' WHEN p = floor(p) THEN CAST(CAST(p AS BIGINT) AS VARCHAR) || '.0'
                                             ELSE CAST(p AS VARCHAR) END || ')'
  FROM crit
  UNION ALL
  SELECT rubric_id, 'comment', criterion_id, position, coalesce(d, 'None') || ' comment' FROM crit
  UNION ALL
  SELECT rubric_id, 'points', criterion_id, position, criterion_id FROM unk
  UNION ALL
  SELECT rubric_id, 'comment', criterion_id, position, criterion_id || ' comment' FROM unk)
SELECT rubric_id, kind, criterion_id, CAST(position AS INTEGER) AS position,
       CASE WHEN count(*) OVER (PARTITION BY rubric_id, kind, heading) > 1
            THEN heading || ' [' || coalesce(criterion_id, 'None') || ']' ELSE heading END AS heading
FROM rows
