WITH runs AS (
    SELECT DISTINCT *, list_filter(
        ['project', 'stage', 'model_family', 'feature_set', 'validation', 'seed'],
        lambda tag: list_contains(list_transform(run_tags, lambda e: e.k), tag) IS NOT TRUE
    ) AS absent
    FROM run_records
)
SELECT run_id, study_id, run_name, len(absent) = 0 AS accepted,
    coalesce(array_to_string(absent, ','), '') AS missing_tags,
    coalesce(list_unique(list_transform(run_tags, lambda e: e.k)), 0)::INT AS n_tags,
    coalesce(list_unique(list_transform(run_params, lambda e: e.k)), 0)::INT AS n_params,
    coalesce(list_unique(list_transform(run_metrics, lambda e: e.k)), 0)::INT AS n_metrics
FROM runs
