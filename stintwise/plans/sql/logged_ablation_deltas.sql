WITH runs AS (SELECT * FROM $logged_runs WHERE stage = 'features' AND isfinite(roc_auc_mean)),
baselines AS (
    SELECT study_id, run_id AS reference_run_id, roc_auc_mean AS to_beat
    FROM runs
    WHERE feature_set = 'raw'
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_id, study_id, feature_set, roc_auc_mean, reference_run_id,
    roc_auc_mean - to_beat AS delta_roc_auc,
    CASE WHEN to_beat IS NULL THEN 'no_reference' WHEN run_id = reference_run_id THEN 'reference'
        WHEN roc_auc_mean > to_beat THEN 'adopt' ELSE 'discard' END AS verdict
FROM runs LEFT JOIN baselines USING (study_id)
