WITH runs AS (
    SELECT *, len(list_filter(run_metrics, lambda e: starts_with(e.k, 'holdout_'))) > 0 AS touched
    FROM $logged_runs
), firsts AS (
    SELECT study_id, run_id AS first_touch_run_id, started_at AS touched_at
    FROM runs
    WHERE touched
    QUALIFY row_number() OVER (PARTITION BY study_id ORDER BY started_at, run_id) = 1
)
SELECT study_id, count(*) AS n_runs, count(*) FILTER (touched) AS n_touches, first_touch_run_id,
    count(*) FILTER (started_at > touched_at) AS n_runs_after, n_touches <= 1 AS one_touch_kept
FROM runs LEFT JOIN firsts USING (study_id)
GROUP BY study_id, first_touch_run_id
