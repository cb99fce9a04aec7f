-- The rows of `scored`, ranked within `part`. Only positive rows get `share_beaten` and
-- `precision_at`, whose means are ROC AUC and average precision.
SELECT *,
    if(y_true = 1,
        (sum(1 - y_true) OVER (PARTITION BY part ORDER BY y_score)
            - sum(1 - y_true) OVER (PARTITION BY part, y_score) / 2)
        / nullif(sum(1 - y_true) OVER (PARTITION BY part), 0), NULL) AS share_beaten,
    if(y_true = 1, avg(y_true) OVER (PARTITION BY part ORDER BY y_score DESC), NULL) AS precision_at
FROM scored
