SELECT model_name, split, k, count(row_id) AS n,
    count(*) FILTER (list_position(ranking, label) > k) AS n_wrong,
    n_wrong / nullif(n, 0) AS error
FROM (
    SELECT *, unnest([1, 3, 5]) AS k
    FROM (SELECT DISTINCT model_name, unnest(['train', 'test']) AS split FROM linear_models)
)
LEFT JOIN (SELECT * FROM scored_rows WHERE label BETWEEN 0 AND 9) USING (model_name, split)
GROUP BY model_name, split, k
