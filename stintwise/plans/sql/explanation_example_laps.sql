WITH scores AS $usable_scores,
candidates AS (
    SELECT *, 'confident_hit' AS example, false AS is_fallback, 0 AS merit
    FROM scores WHERE y_true = 1 AND y_score > 0.9
    UNION ALL
    SELECT *, 'confident_hit', true, y_score FROM scores WHERE y_true = 1
    UNION ALL
    SELECT *, 'drift_miss', false, 0
    FROM scores WHERE race_year = 2023 AND y_true = 1 AND y_score < 0.3
    UNION ALL
    SELECT *, 'drift_miss', true, abs(y_true - y_score) FROM scores WHERE race_year = 2023
)
SELECT run_name, example, id, race_year, y_true, y_score, is_fallback
FROM candidates
QUALIFY row_number()
    OVER (PARTITION BY run_name, example ORDER BY is_fallback, merit DESC, id, fold_idx) = 1
