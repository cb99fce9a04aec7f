SELECT count(*) AS n_rows,
    (SELECT count(DISTINCT id) FROM laps_test) AS n_test_ids,
    count(*) - count(DISTINCT id) AS n_repeated_rows,
    (SELECT count(*) FROM (SELECT id FROM laps_test EXCEPT SELECT id FROM submission_template))
        AS n_missing_ids,
    count(DISTINCT id) FILTER (id NOT IN (SELECT id FROM laps_test)) AS n_unknown_ids,
    count(*) - count(probability) AS n_invalid_rows,
    min(probability) AS min_probability,
    max(probability) AS max_probability,
    n_repeated_rows + n_invalid_rows = 0
        AND list(DISTINCT id ORDER BY id) = (SELECT list(DISTINCT id ORDER BY id) FROM laps_test)
        AS is_valid
FROM (
    SELECT id, if(pit_next_lap BETWEEN 0 AND 1, pit_next_lap, NULL) AS probability
    FROM submission_template
)
