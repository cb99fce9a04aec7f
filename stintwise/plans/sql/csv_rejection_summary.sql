WITH outcomes AS (
    SELECT delivery_id, side,
        CASE
            WHEN NOT bool_and(is_whole) THEN 'wrong number of fields'
            WHEN NOT bool_and(is_valid)
                THEN 'invalid ' || arg_min(name, place) FILTER (NOT is_valid)
            WHEN bool_or(name = 'id' AND field IS NULL) THEN 'missing id'
        END AS rejection
    FROM $delivered_fields
    GROUP BY delivery_id, side, row_no
)
SELECT side, rejection, count(*) AS n_lines, count(DISTINCT delivery_id) AS n_deliveries,
    min(delivery_id) AS first_delivery_id
FROM outcomes
WHERE rejection IS NOT NULL
GROUP BY ALL
