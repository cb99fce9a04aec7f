WITH members AS (
    SELECT run_name, y_true, y_score, (y_pred <> y_true)::INT AS is_error,
        unnest(['driver', 'confidence']) AS segmentation,
        unnest([
            driver, list_filter(range(1, 11), lambda i: least(y_score, 1) <= i / 10)[1]::VARCHAR
        ]) AS segment
    FROM $usable_scores JOIN $train_laps USING (id)
), scored AS (
    SELECT *, (run_name, segmentation, segment) AS part FROM members
)
SELECT run_name, segmentation, segment, count(*) AS n_samples, sum(is_error)::BIGINT AS n_errors,
    avg(is_error) AS error_rate, avg(y_true) AS pos_rate, avg(share_beaten) AS roc_auc,
    avg(precision_at) AS pr_auc
FROM $ranked_rows
GROUP BY ALL
