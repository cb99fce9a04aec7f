-- Every cell of both lap tables as text, with NaN as null.
WITH cells AS (
    SELECT 'train' AS side, * FROM (SELECT COLUMNS(*)::VARCHAR FROM laps_train)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'test' AS side, * FROM (SELECT COLUMNS(*)::VARCHAR FROM laps_test)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
), types AS (
    SELECT column_name,
        CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE laps_train)
)
SELECT side, column_name, data_type,
    CASE WHEN data_type <> 'double' THEN cell WHEN cell = '-0.0' THEN '0.0'
        WHEN cell NOT IN ('nan', '-nan') THEN cell END AS cell
FROM cells JOIN types USING (column_name)
