-- The newest file of each name in each delivery, with `records` as lists of unquoted fields.
SELECT *,
    list_transform(
        list_filter(
            regexp_split_to_array(regexp_replace(file_text, '^\x{FEFF}', ''), '\r?\n'),
            lambda line: line <> ''),
        lambda line: list_transform(
            regexp_extract_all(',' || line, ',((?:[^,"]|"[^"]*(?:"|\z))*)', 1),
            lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))) AS records
FROM csv_files
QUALIFY file_id = max(file_id) OVER (PARTITION BY delivery_id, file_name)
