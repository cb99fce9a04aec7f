WITH runs AS (
    SELECT *, first_value(run_id) OVER experiment AS original_run_id,
        first_value(metric_abs_tolerance) OVER experiment AS tolerance
    FROM $logged_runs
    WINDOW experiment AS (PARTITION BY study_id, run_name ORDER BY started_at, run_id)
), entries AS (
    SELECT run_id, entry.k AS k, entry.v AS v
    FROM (
        SELECT *, unnest(run_metrics) AS entry, generate_subscripts(run_metrics, 1) AS i FROM runs
    )
    QUALIFY i = max(i) OVER (PARTITION BY run_id, entry.k)
), differences AS (
    SELECT runs.run_id, count(*) AS n, max(abs(again.v - original.v)) AS max_abs_diff
    FROM runs
    JOIN entries again ON again.run_id = runs.run_id
    JOIN entries original ON original.run_id = original_run_id AND original.k = again.k
    WHERE starts_with(again.k, 'cv_') AND isfinite(again.v) AND isfinite(original.v)
    GROUP BY ALL
)
SELECT run_id, study_id, run_name, original_run_id, coalesce(n, 0)::INT AS n_compared, max_abs_diff,
    if(isfinite(tolerance), tolerance, NULL) AS allowed_diff,
    max_abs_diff <= allowed_diff AS reproduced
FROM runs LEFT JOIN differences USING (run_id)
WHERE run_id <> original_run_id
