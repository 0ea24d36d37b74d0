SELECT row_id, row_number() OVER (ORDER BY row_id)::INT AS line_no, cluster_no AS prediction
FROM assigned_rows
QUALIFY line_no <= 10000
