SELECT row_id, coalesce(newest.label, original.label) AS label, label_id,
    coalesce(newest.label, original.label) IS DISTINCT FROM original.label AS changed
FROM training_rows AS original LEFT JOIN newest_labels AS newest USING (row_id)
