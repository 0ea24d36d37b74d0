SELECT row_id, scores
FROM training_rows
LEFT JOIN (SELECT row_id, scores FROM scored_rows WHERE model_name = 'current') USING (row_id)
