SELECT 2025 AS holdout_year,
    count(*) FILTER (race_year <> 2025) AS n_dev,
    count(*) FILTER (race_year = 2025) AS n_holdout,
    count(DISTINCT (race, race_year)) FILTER (race_year <> 2025) AS n_dev_events,
    count(DISTINCT race) FILTER (race_year = 2025) AS n_holdout_events,
    count(DISTINCT id) FILTER (race_year = 2025) AS n_ids_stored,
    min(id) FILTER (race_year = 2025) AS min_holdout_id,
    max(id) FILTER (race_year = 2025) AS max_holdout_id
FROM $train_laps
