, f AS (
  SELECT *, count(*) OVER (PARTITION BY course_id, id) AS entries,
         row_number() OVER (PARTITION BY course_id, id ORDER BY roster_seq) AS rn
  FROM users)
SELECT course_id, id AS user_id, enrollment_type, name, sortable_name, sis_user_id, roster_seq, entries
FROM f WHERE rn = 1
