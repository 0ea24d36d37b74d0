SELECT row_id, label_id, newest_labels.label, features
FROM usable_rows JOIN newest_labels USING (row_id)
