WITH scores AS (
    SELECT * FROM $usable_scores
    WHERE run_name IN ('boost_main', 'boost_depthwise', 'boost_ordered', 'forest_wide')
    QUALIFY fold_idx = min(fold_idx) OVER (PARTITION BY run_name, id)
)
SELECT id,
    max(fold_idx) FILTER (run_name = 'boost_main') AS fold_idx,
    max(y_true) FILTER (run_name = 'boost_main') AS y_true,
    max(y_score) FILTER (run_name = 'boost_main') AS boost_main,
    max(y_score) FILTER (run_name = 'boost_depthwise') AS boost_depthwise,
    max(y_score) FILTER (run_name = 'boost_ordered') AS boost_ordered,
    max(y_score) FILTER (run_name = 'forest_wide') AS forest_wide,
    count(*) = 4 AS is_complete
FROM scores
GROUP BY id
