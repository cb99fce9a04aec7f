-- Each declared field of each data line that is up for loading, and whether it is valid.
WITH declared(place, name, header, kind) AS (
    VALUES (1, 'id', 'id', 'bigint'), (2, 'driver', 'Driver', 'text'),
        (3, 'compound', 'Compound', 'text'), (4, 'race', 'Race', 'text'),
        (5, 'race_year', 'Year', 'int'), (6, 'pit_stop', 'PitStop', 'int'),
        (7, 'lap_number', 'LapNumber', 'int'), (8, 'stint', 'Stint', 'int'),
        (9, 'tyre_life', 'TyreLife', 'double'), (10, 'track_position', 'Position', 'int'),
        (11, 'lap_time_s', 'LapTime (s)', 'double'),
        (12, 'lap_time_delta', 'LapTime_Delta', 'double'),
        (13, 'cumulative_degradation', 'Cumulative_Degradation', 'double'),
        (14, 'race_progress', 'RaceProgress', 'double'),
        (15, 'position_change', 'Position_Change', 'double'),
        (16, 'pit_next_lap', 'PitNextLap', 'int')
), lines AS (
    SELECT delivery_id, file_name[:-5] AS side, records[1] AS headers,
        unnest(records[2:]) AS fields, generate_subscripts(records[2:], 1) AS row_no
    FROM $chosen_files
    WHERE file_name IN ('train.csv', 'test.csv')
        AND file_id IN (SELECT file_id FROM $csv_delivery_manifest WHERE delivery_status = 'ok')
)
SELECT delivery_id, side, row_no, place, name,
    len(fields) = len(headers) AS is_whole,
    nullif(fields[list_position(headers, header)], '') AS field,
    field IS NULL OR CASE kind
        WHEN 'text' THEN true
        WHEN 'double' THEN field SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'
            AND coalesce(isfinite(try_cast(field AS DOUBLE)), false)
        WHEN 'int' THEN field SIMILAR TO '-?[0-9]+' AND try_cast(field AS INT) IS NOT NULL
        ELSE field SIMILAR TO '-?[0-9]+' AND try_cast(field AS BIGINT) IS NOT NULL
    END AS is_valid
FROM lines, declared
