WITH scored AS (SELECT *, run_name AS part FROM $usable_scores)
SELECT run_name, count(*) AS n_rows,
    count(*) FILTER (y_pred = 1 AND y_true = 1) AS true_pos,
    count(*) FILTER (y_pred = 1 AND y_true = 0) AS false_pos,
    count(*) FILTER (y_pred = 0 AND y_true = 1) AS false_neg,
    count(*) FILTER (y_pred = 0 AND y_true = 0) AS true_neg,
    avg((y_pred <> y_true)::INT) AS error_rate,
    avg(share_beaten) AS roc_auc, avg(precision_at) AS pr_auc
FROM $ranked_rows
GROUP BY run_name
