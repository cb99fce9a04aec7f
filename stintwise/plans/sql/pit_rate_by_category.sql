SELECT dimension, category, count(*) AS n_laps, sum(pit_next_lap)::BIGINT AS n_positive,
    avg(pit_next_lap) AS pit_next_rate, avg(pit_stop) AS pit_stop_rate
FROM $category_laps
GROUP BY ALL
