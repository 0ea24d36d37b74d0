SELECT source_id, count(*) AS n,
    avg(was_wrong::INT) AS error_previous, avg(is_wrong::INT) AS error_current,
    count(*) FILTER (was_wrong AND NOT is_wrong) AS n_fixed,
    count(*) FILTER (is_wrong AND NOT was_wrong) AS n_broken
FROM (
    SELECT source_id,
        bool_or(model_name = 'previous' AND prediction != label) AS was_wrong,
        bool_or(model_name = 'current' AND prediction != label) AS is_wrong
    FROM scored_rows
    WHERE label BETWEEN 0 AND 9
    GROUP BY source_id, row_id
)
GROUP BY source_id
