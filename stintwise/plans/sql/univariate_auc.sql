WITH laps AS $labelled_laps,
scored AS (
    SELECT feature, (feature, x IS NULL) AS part, x AS y_score, pit_next_lap AS y_true
    FROM $numeric_values
)
SELECT feature, count(y_score) FILTER (y_true = 1) AS n_positive,
    count(y_score) FILTER (y_true = 0) AS n_negative,
    avg(share_beaten) FILTER (y_score IS NOT NULL) AS roc_auc,
    greatest(roc_auc, 1 - roc_auc) AS separation
FROM $ranked_rows
GROUP BY feature
