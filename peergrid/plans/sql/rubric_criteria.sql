SELECT r.id AS rubric_id, CAST(u.pos - 1 AS INTEGER) AS criterion_pos, u.c.id AS criterion_id,
       u.c.description AS description, u.c.points AS points, r.points_possible
FROM rubrics r, (SELECT unnest(r.data) AS c, generate_subscripts(r.data, 1) AS pos) u
