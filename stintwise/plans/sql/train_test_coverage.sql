WITH members AS (
    SELECT dimension, member, bool_or(side = 'train') AS in_train, bool_or(side = 'test') AS in_test
    FROM (
        SELECT side,
            unnest(['id', 'driver', 'compound', 'race', 'race_year', 'event', 'sequence'])
                AS dimension,
            unnest([[id::VARCHAR], [driver], [compound], [race], [race_year::VARCHAR],
                [race, race_year::VARCHAR], [driver, race, race_year::VARCHAR]]) AS member
        FROM $both_sides
    )
    GROUP BY ALL
)
SELECT dimension, count(member[1]) FILTER (in_train AND in_test) AS n_both,
    count(member[1]) FILTER (NOT in_test) AS n_train_only,
    count(member[1]) FILTER (NOT in_train) AS n_test_only,
    n_train_only + n_test_only = 0 AS same_values
FROM members
GROUP BY dimension
