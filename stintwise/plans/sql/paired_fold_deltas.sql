WITH folds AS $fold_level_scores,
deltas AS (
    SELECT run.*, run.roc_auc - main.roc_auc AS delta
    FROM folds run
    LEFT JOIN folds main ON main.run_name = 'boost_main' AND main.fold_idx = run.fold_idx
    WHERE run.run_name <> 'boost_main'
)
SELECT run_name, evaluation_status, promotion_evaluation_valid, count(delta)::INT AS n_folds,
    (count(*) FILTER (round(delta, 12) > 0))::INT AS n_folds_won, avg(delta) AS mean_delta,
    median(delta) AS median_delta, min(delta) AS min_delta, max(delta) AS max_delta
FROM deltas
GROUP BY ALL
