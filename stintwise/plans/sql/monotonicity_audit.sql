SELECT column_name, count(DISTINCT car) AS n_sequences,
    count(DISTINCT car) FILTER (step < 0) AS n_dropping,
    n_dropping / n_sequences AS dropping_share,
    count(*) FILTER (step < 0) AS n_drops, max(-step) FILTER (step < 0) AS largest_drop
FROM (
    SELECT (driver, race, race_year) AS car, unnest(['stint', 'race_progress']) AS column_name,
        unnest([stint_step, progress_step]) AS step
    FROM $lap_changes
)
GROUP BY column_name
