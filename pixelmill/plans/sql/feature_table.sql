SELECT row_id, vector AS features FROM usable_rows
