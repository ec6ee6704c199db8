, m AS (
  SELECT DISTINCT course_id, assignment_id, assessment_id FROM rrows WHERE assessment_id IS NOT NULL),
it AS (
  SELECT m.course_id, m.assignment_id, u.x.comments AS text
  FROM m JOIN ra ON ra.id = m.assessment_id, (SELECT unnest(ra.data) AS x) u),
ic AS (
  SELECT assignment_id, min(course_id) AS c1, count(*) AS n, avg(length(text)) AS mean_len, max(length(text)) AS max_len
  FROM it WHERE text IS NOT NULL GROUP BY ALL),
st AS (
  SELECT s.course_id, s.assignment_id, u.c.comment AS text
  FROM submissions s, (SELECT unnest(s.submission_comments) AS c) u),
sc AS (
  SELECT assignment_id, min(course_id) AS c2, count(*) AS n, avg(length(text)) AS mean_len, max(length(text)) AS max_len
  FROM st WHERE text IS NOT NULL GROUP BY ALL)
SELECT coalesce(ic.c1, sc.c2) AS course_id, coalesce(ic.assignment_id, sc.assignment_id) AS assignment_id,
       coalesce(ic.n, 0) AS n_item_comments, ic.mean_len AS mean_item_len, CAST(ic.max_len AS INTEGER) AS max_item_len,
       coalesce(sc.n, 0) AS n_sub_comments, sc.mean_len AS mean_sub_len, CAST(sc.max_len AS INTEGER) AS max_sub_len
FROM ic FULL JOIN sc ON sc.assignment_id = ic.assignment_id
