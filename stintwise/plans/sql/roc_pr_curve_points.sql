SELECT DISTINCT run_name, y_score AS threshold,
    (sum(y_true) OVER above)::BIGINT AS true_pos,
    (sum(1 - y_true) OVER above)::BIGINT AS false_pos,
    sum(y_true) OVER above / nullif(sum(y_true) OVER run, 0) AS recall,
    sum(1 - y_true) OVER above / nullif(sum(1 - y_true) OVER run, 0) AS false_pos_rate,
    avg(y_true) OVER above AS precision_at
FROM $usable_scores
WINDOW run AS (PARTITION BY run_name), above AS (PARTITION BY run_name ORDER BY y_score DESC)
