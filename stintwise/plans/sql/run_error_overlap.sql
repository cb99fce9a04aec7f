WITH scores AS (
    SELECT *, y_pred <> y_true AS wrong
    FROM $usable_scores
    QUALIFY fold_idx = min(fold_idx) OVER (PARTITION BY run_name, id)
)
SELECT a.run_name AS run_a, b.run_name AS run_b, count(*) AS n_shared,
    count(*) FILTER (a.wrong AND b.wrong) AS n_both_wrong,
    count(*) FILTER (a.wrong AND NOT b.wrong) AS n_only_a_wrong,
    count(*) FILTER (b.wrong AND NOT a.wrong) AS n_only_b_wrong,
    nullif(corr(a.y_score, b.y_score), 'nan') AS score_correlation
FROM scores a JOIN scores b ON a.id = b.id AND a.run_name < b.run_name
GROUP BY ALL
