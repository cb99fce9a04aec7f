WITH laps AS (SELECT *, race_year <> 2025 AND pit_next_lap IN (0, 1) AS wanted FROM $train_laps),
scores AS (
    SELECT run_name, id, list(DISTINCT fold_idx) AS folds
    FROM model_scores
    WHERE isfinite(y_score)
    GROUP BY ALL
), runs AS (
    SELECT run_name, (SELECT count(*) FROM laps WHERE wanted) AS n_expected,
        count(*) FILTER (wanted AND len(folds) = 1) AS n_once,
        count(*) FILTER (wanted AND len(folds) > 1) AS n_repeated,
        (SELECT count(*) FROM laps WHERE wanted) - count(*) FILTER (wanted) AS n_missing,
        count(*) FILTER (race_year = 2025) AS n_holdout,
        count(*) FILTER (race_year IS NULL) AS n_unknown,
        array_to_string(list_sort(list_distinct(flatten(list(folds)))), ',') AS fold_list
    FROM scores LEFT JOIN laps USING (id)
    GROUP BY run_name
)
SELECT *, same_folds AND n_repeated + n_missing + n_holdout + n_unknown = 0 AS is_complete
FROM (
    SELECT *, fold_list IN (SELECT fold_list FROM runs WHERE run_name = 'boost_main') AS same_folds
    FROM runs
)
