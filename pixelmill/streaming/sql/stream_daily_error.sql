SELECT make_timestamp(epoch_us(captured_at))::DATE AS capture_day, count(wrong) AS n,
    count(*) - count(wrong) AS n_skipped, count(*) FILTER (wrong) AS n_wrong,
    avg(wrong::INT) AS error
FROM training_rows
LEFT JOIN (
    SELECT row_id, prediction != label AS wrong
    FROM scored_rows
    WHERE model_name = 'current' AND label BETWEEN 0 AND 9
) USING (row_id)
WHERE captured_at IS NOT NULL
GROUP BY capture_day
