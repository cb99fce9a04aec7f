WITH raw_laps AS (SELECT DISTINCT * FROM laps_test)
SELECT * FROM $finite_laps
