WITH files AS (
    SELECT delivery_id, file_name[:-5] AS side, records[1] AS headers,
        list_filter(records[2:], lambda fields: len(fields) = len(records[1])) AS lines
    FROM $chosen_files
    WHERE file_name IN ('train.csv', 'test.csv')
    QUALIFY count(*) OVER (PARTITION BY delivery_id) = 2
), cells AS (
    SELECT delivery_id, side, column_name,
        nullif(fields[list_position(headers, column_name)], '') AS field
    FROM (
        SELECT *, unnest(list_distinct(headers)) AS column_name
        FROM (SELECT * EXCLUDE (lines), unnest(list_append(lines, NULL)) AS fields FROM files)
    )
    WHERE NOT (side = 'train' AND column_name = 'PitNextLap')
), kinds AS (
    SELECT delivery_id, side, column_name,
        CASE
            WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(field SIMILAR TO '-?[0-9]+') THEN 'integer'
            WHEN bool_and(field SIMILAR TO '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?') THEN 'decimal'
            ELSE 'text'
        END AS kind
    FROM cells
    GROUP BY ALL
), compared AS (
    SELECT delivery_id, column_name, max(kind) FILTER (side = 'train') AS train_kind,
        max(kind) FILTER (side = 'test') AS test_kind, count(*) AS n_sides
    FROM kinds
    GROUP BY ALL
)
SELECT delivery_id, column_name,
    CASE WHEN n_sides = 2 THEN 'kind_differs' WHEN test_kind IS NULL THEN 'only_train'
        ELSE 'only_test' END AS issue,
    if(n_sides = 2, 'warning', 'error') AS severity, train_kind, test_kind
FROM compared
WHERE train_kind IS DISTINCT FROM test_kind
QUALIFY n_sides = min(n_sides) OVER (PARTITION BY delivery_id)
