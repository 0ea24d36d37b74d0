SELECT label_id, row_id, label, delay // 1000000 AS delay_seconds
FROM (
    SELECT label_id, row_id, valid_labels.label,
        epoch_us(labeled_at) - epoch_us(captured_at) AS delay
    FROM usable_rows JOIN valid_labels USING (row_id)
)
WHERE delay BETWEEN 0 AND 86400000000
