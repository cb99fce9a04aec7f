WITH scored AS (SELECT *, (run_name, fold_idx) AS part FROM $usable_scores)
SELECT run_name, fold_idx, count(*) AS n_rows, sum(y_true)::BIGINT AS n_positive,
    avg(share_beaten) AS roc_auc, avg(precision_at) AS pr_auc, evaluation_status,
    promotion_evaluation_valid
FROM $ranked_rows LEFT JOIN outside_runs USING (run_name)
GROUP BY ALL
