, items AS (
  SELECT ra.id AS assessment_id, CAST(u.pos - 1 AS INTEGER) AS item_pos, u.it.criterion_id AS criterion_id,
         u.it.points AS raw, trim(u.it.points, E' \t\r\n') AS tok
  FROM ra, (SELECT unnest(ra.data) AS it, generate_subscripts(ra.data, 1) AS pos) u)
SELECT assessment_id, item_pos, criterion_id, raw,
       CASE WHEN regexp_full_match(tok, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(tok AS DOUBLE) END AS points,
       CASE WHEN regexp_full_match(tok, '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'ok'
            WHEN tok = 'NaN' THEN 'nan' ELSE 'invalid' END AS points_status
FROM items
