SELECT file_id, record_no, split,
    [0.299 * rgb[1]::DOUBLE + 0.587 * rgb[2]::DOUBLE + 0.114 * rgb[3]::DOUBLE
        FOR rgb IN list_zip(bytes[2:1025], bytes[1026:2049], bytes[2050:3073])] AS features,
    [if(class_no = label, 1, -1)::DOUBLE FOR class_no IN range(10)] AS indicators
FROM records
WHERE is_whole AND label <= 9
