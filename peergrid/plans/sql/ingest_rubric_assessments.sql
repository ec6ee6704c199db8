SELECT id, rubric_id, assessment_seq, assessor_id, artifact_id, assessment_type, score,
       CAST(len(data) AS BIGINT) AS n_items,
       CAST(len(list_filter(data, lambda x: NOT coalesce(regexp_full_match(trim(x.points), '-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?'), false))) AS BIGINT) AS n_invalid
FROM ra
