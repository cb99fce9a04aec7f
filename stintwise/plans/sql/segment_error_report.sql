WITH spanned AS (
    SELECT *,
        stint - min(stint) OVER run AS stint_offset,
        max(stint) OVER run - min(stint) OVER run AS stint_span,
        track_position - min(track_position) OVER run AS position_offset,
        max(track_position) OVER run - min(track_position) OVER run AS position_span
    FROM $scored_error_rows
    WINDOW run AS (PARTITION BY run_name)
), members AS (
    SELECT run_name, y_true, y_score, is_error,
        unnest(['race', 'race_year', 'compound', 'stint', 'track_position', 'race_phase'])
            AS segmentation,
        unnest([
            race, race_year::VARCHAR, compound,
            list_filter(range(1, 6), lambda i: 5 * stint_offset <= i * stint_span)[1]::VARCHAR,
            list_filter(
                range(1, 6), lambda i: 5 * position_offset <= i * position_span)[1]::VARCHAR,
            CASE WHEN race_progress <= 0 THEN NULL WHEN race_progress <= 0.33 THEN 'early'
                WHEN race_progress <= 0.67 THEN 'mid' WHEN race_progress <= 1 THEN 'late' END
        ]) AS segment
    FROM spanned
), scored AS (
    SELECT *, (run_name, segmentation, segment) AS part FROM members WHERE segment IS NOT NULL
)
SELECT run_name, segmentation, segment, count(*) AS n_samples, sum(is_error)::BIGINT AS n_errors,
    avg(is_error) AS error_rate, avg(y_true) AS pos_rate, avg(share_beaten) AS roc_auc,
    avg(precision_at) AS pr_auc
FROM $ranked_rows
GROUP BY ALL
