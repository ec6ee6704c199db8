, c AS (
  SELECT s.course_id, u.c.author_id AS author_id, u.c.author_name AS author_name, u.c.created_at AS created_at, u.c.id AS cid
  FROM submissions s, (SELECT unnest(s.submission_comments) AS c) u),
n AS (
  SELECT course_id, author_id, count(*) AS n_comments, arg_max(author_name, (created_at, cid)) AS author_name0,
         max((created_at, cid)) AS k
  FROM c WHERE author_id IS NOT NULL GROUP BY ALL),
nm AS (
  SELECT n.course_id, n.author_id, n.n_comments, c.author_name
  FROM n JOIN c ON c.course_id = n.course_id AND c.author_id = n.author_id AND (c.created_at, c.cid) = n.k),
r AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY course_id ORDER BY n_comments DESC, author_id) AS INTEGER) AS rank FROM nm)
SELECT course_id, rank, author_id, n_comments, author_name FROM r WHERE rank <= 10
