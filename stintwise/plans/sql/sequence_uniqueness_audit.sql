WITH records AS (
    SELECT *,
        count(*) OVER (PARTITION BY driver, race, race_year) AS sequence_rows,
        row_number() OVER (PARTITION BY driver, race, race_year, lap_number) AS copy_no
    FROM (SELECT DISTINCT id, driver, race, race_year, lap_number FROM $both_sides)
)
SELECT race, race_year, count(*) AS n_records, count(DISTINCT driver) AS n_sequences,
    max(sequence_rows) AS max_sequence_rows,
    first(driver ORDER BY sequence_rows DESC, driver) AS longest_driver,
    count(*) FILTER (copy_no = 2) AS n_clashing_laps,
    count(*) FILTER (copy_no > 1) AS n_surplus_records
FROM records
GROUP BY ALL
