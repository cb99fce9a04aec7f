WITH raw_laps AS (SELECT DISTINCT * FROM laps_train)
SELECT * FROM $finite_laps
