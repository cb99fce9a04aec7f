SELECT run_name, race, race_year, count(*) AS n_rows,
    count(*) FILTER (y_pred <> y_true) AS n_errors, avg((y_pred <> y_true)::INT) AS error_rate,
    avg(y_true) AS pos_rate, avg(y_score) AS mean_score
FROM $usable_scores
GROUP BY ALL
