-- The distinct run records with the last value of some keys.
SELECT *,
    list_filter(run_tags, lambda e: e.k = 'stage')[-1].v AS stage,
    list_filter(run_tags, lambda e: e.k = 'model_family')[-1].v AS model_family,
    list_filter(run_tags, lambda e: e.k = 'feature_set')[-1].v AS feature_set,
    list_filter(run_metrics, lambda e: e.k = 'cv_roc_auc_mean')[-1].v AS roc_auc_mean
FROM (SELECT DISTINCT * FROM run_records)
