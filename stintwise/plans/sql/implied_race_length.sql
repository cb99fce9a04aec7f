SELECT driver, race, race_year, count(*) AS n_laps, min(lap_number / race_progress) AS min_length,
    max(lap_number / race_progress) AS max_length, max_length - min_length AS length_spread
FROM $train_laps
WHERE race_progress > 0
GROUP BY driver, race, race_year
