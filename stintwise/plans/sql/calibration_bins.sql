SELECT run_name, list_filter(range(1, 11), lambda i: score <= i / 10)[1]::INT AS bin_no,
    count(*) AS n_rows, avg(score) AS mean_score, avg(y_true) AS pos_rate
FROM (SELECT *, least(greatest(y_score, 0), 1) AS score FROM $usable_scores)
GROUP BY ALL
