WITH folds AS $fold_level_scores,
paired AS (
    SELECT policy_id, count(*) AS n, avg(c.roc_auc - i.roc_auc) AS mean_roc_delta,
        avg(c.pr_auc - i.pr_auc) AS mean_pr_delta
    FROM challenger_policies
    JOIN folds c ON c.run_name = challenger
    JOIN folds i ON i.run_name = incumbent AND i.fold_idx = c.fold_idx
    WHERE c.roc_auc IS NOT NULL AND i.roc_auc IS NOT NULL
    GROUP BY policy_id
), gates AS (
    SELECT policy_id, challenger, incumbent, coalesce(n, 0)::INT AS n_folds, mean_roc_delta,
        mean_pr_delta,
        (registered_at < started_at) IS TRUE AS preregistered,
        (promotion_evaluation_valid = 'true') IS TRUE AS evaluation_ok,
        leakage_audit_passed IS TRUE AS leakage_ok,
        (n = (SELECT count(DISTINCT fold_idx) FROM folds WHERE run_name IN (challenger, incumbent)))
            IS TRUE AS folds_ok,
        (isfinite(roc_auc_mpe) AND mean_roc_delta >= roc_auc_mpe) IS TRUE AS gain_ok,
        (isfinite(pr_auc_tolerance) AND mean_pr_delta >= -pr_auc_tolerance) IS TRUE AS pr_ok,
        isfinite(latency_budget_ms) IS NOT TRUE
            OR (isfinite(predict_ms_per_1k_rows) AND predict_ms_per_1k_rows <= latency_budget_ms)
            IS TRUE AS latency_ok
    FROM challenger_policies
    LEFT JOIN paired USING (policy_id)
    LEFT JOIN outside_runs ON outside_runs.run_name = challenger
)
SELECT *,
    preregistered AND evaluation_ok AND leakage_ok AND folds_ok AND gain_ok AND pr_ok AND latency_ok
        AS all_passed
FROM gates
