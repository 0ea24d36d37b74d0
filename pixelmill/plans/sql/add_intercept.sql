SELECT row_id, CASE WHEN vector IS NOT NULL THEN list_prepend(1, vector) END AS features
FROM training_rows LEFT JOIN usable_rows USING (row_id)
