SELECT model_name, row_id, ranking[:3] AS classes FROM scored_rows
