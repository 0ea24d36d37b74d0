SELECT model_name, class_no,
    count(*) FILTER (label = class_no) AS n_actual,
    count(*) FILTER (prediction = class_no) AS n_predicted,
    count(*) FILTER (label = class_no AND prediction = class_no) AS n_correct,
    n_correct / nullif(n_predicted, 0) AS class_precision,
    n_correct / nullif(n_actual, 0) AS class_recall,
    2 * n_correct / nullif(n_actual + n_predicted, 0) AS f1
FROM linear_models
LEFT JOIN (SELECT * FROM scored_rows WHERE split = 'test' AND label BETWEEN 0 AND 9)
    USING (model_name)
GROUP BY model_name, class_no
