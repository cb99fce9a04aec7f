SELECT race, race_year, count(*) AS n_laps, avg(lap_time_s) AS mean_s,
    median(lap_time_s) AS median_s, max(lap_time_s) AS max_s,
    count(*) FILTER (lap_time_s > 150) AS n_over_cap, avg(least(lap_time_s, 150)) AS capped_mean_s
FROM $train_laps
WHERE lap_time_s IS NOT NULL
GROUP BY ALL
