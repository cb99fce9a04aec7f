WITH expected AS (
    SELECT delivery_id, unnest(['train.csv', 'test.csv', 'sample_submission.csv']) AS file_name
    FROM (SELECT DISTINCT delivery_id FROM csv_files)
), files AS (
    SELECT *, coalesce(list_contains(records[1], 'PitNextLap'), false) AS has_label
    FROM expected LEFT JOIN $chosen_files USING (delivery_id, file_name)
)
SELECT delivery_id, file_name, file_id, strlen(file_text) AS n_bytes, sha256(file_text) AS sha256,
    if(len(records) = 0, 0, len(records[1]))::INT AS n_cols,
    len(records[2:]) AS n_rows,
    CASE
        WHEN bool_or(file_id IS NULL) OVER delivery THEN 'missing_file'
        WHEN bool_or(file_name = 'train.csv' AND NOT has_label) OVER delivery THEN 'label_missing'
        WHEN bool_or(file_name = 'test.csv' AND has_label) OVER delivery THEN 'label_leaked'
        ELSE 'ok'
    END AS delivery_status
FROM files
WINDOW delivery AS (PARTITION BY delivery_id)
