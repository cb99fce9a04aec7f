SELECT dimension, count(*) AS n_categories, avg(pit_next_rate) AS mean_rate,
    stddev_samp(pit_next_rate) AS std_rate, min(pit_next_rate) AS min_rate,
    max(pit_next_rate) AS max_rate
FROM $pit_rate_by_category
GROUP BY dimension
