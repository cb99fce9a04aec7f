WITH best AS (
    SELECT study_id, model_family, count(*) OVER family AS n_runs, run_id AS best_run_id,
        run_name AS best_run_name, roc_auc_mean AS best_roc_auc,
        coalesce(list_aggregate(list_transform(run_params, lambda e: e.k || '=' || e.v),
            'string_agg', ';'), '') AS best_params
    FROM $logged_runs
    WHERE stage = 'tuning' AND model_family IS NOT NULL AND isfinite(roc_auc_mean)
    WINDOW family AS (PARTITION BY study_id, model_family)
    QUALIFY row_number() OVER (family ORDER BY roc_auc_mean DESC, run_id) = 1
)
SELECT *,
    (row_number() OVER (PARTITION BY study_id ORDER BY best_roc_auc DESC, model_family))::INT
        AS family_rank,
    family_rank <= 2 AS selected
FROM best
