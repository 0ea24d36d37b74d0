SELECT row_id, cluster_no AS prediction, distance
FROM training_rows LEFT JOIN assigned_rows USING (row_id)
