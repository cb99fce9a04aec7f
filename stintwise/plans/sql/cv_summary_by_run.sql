WITH runs AS (
    SELECT run_name, count(*)::INT AS n_folds, avg(roc_auc) AS roc_auc_mean,
        stddev_pop(roc_auc) AS roc_auc_std, avg(pr_auc) AS pr_auc_mean,
        stddev_pop(pr_auc) AS pr_auc_std
    FROM $fold_level_scores
    WHERE roc_auc IS NOT NULL
    GROUP BY run_name
)
SELECT *,
    roc_auc_mean - (SELECT roc_auc_mean FROM runs WHERE run_name = 'boost_main')
        AS delta_vs_incumbent,
    (row_number() OVER (ORDER BY round(roc_auc_mean, 12) DESC, run_name))::INT AS run_rank
FROM runs
