WITH events AS (
    SELECT *, count(*) OVER (PARTITION BY run_name, event_key) > 1 AS is_shared
    FROM (
        SELECT DISTINCT run_name, fold_idx, race || '|' || race_year AS event_key FROM model_scores
    )
)
SELECT run_name, fold_idx, count(*) AS n_events, count(*) FILTER (is_shared) AS n_overlapping,
    coalesce(array_to_string((list(event_key ORDER BY event_key) FILTER (is_shared))[:5], ';'), '')
        AS first_keys,
    n_overlapping = 0 AS is_disjoint
FROM events
GROUP BY run_name, fold_idx
