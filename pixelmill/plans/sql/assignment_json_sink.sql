SELECT row_id, vector AS features, cluster_no AS prediction FROM assigned_rows
