, firsts AS (
  SELECT course_id, id, name, min(roster_seq) AS s FROM users WHERE name IS NOT NULL GROUP BY ALL),
names AS (
  SELECT course_id, id, list(name ORDER BY s) AS names FROM firsts GROUP BY ALL),
d AS (
  SELECT course_id, id, count(*) AS entries FROM users GROUP BY ALL HAVING count(*) >= 2)
SELECT d.course_id, d.id AS user_id, d.entries, coalesce(n.names, []::VARCHAR[]) AS names,
       len(coalesce(n.names, []::VARCHAR[])) > 1 AS name_conflict
FROM d LEFT JOIN names n USING (course_id, id)
