SELECT label, row_number() OVER (PARTITION BY label ORDER BY margin DESC, row_id)::INT AS place,
    row_id, prediction, margin
FROM (
    SELECT *, list_max(scores) - scores[label + 1] AS margin
    FROM scored_rows
    WHERE model_name = 'current' AND label BETWEEN 0 AND 9 AND prediction != label
)
QUALIFY place <= 20
