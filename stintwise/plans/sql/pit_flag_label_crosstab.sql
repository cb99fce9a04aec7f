SELECT pit_stop, count(*) FILTER (pit_next_lap = 0) AS n_negative,
    count(*) FILTER (pit_next_lap = 1) AS n_positive, avg(pit_next_lap) AS pit_next_rate
FROM $labelled_laps
WHERE pit_stop IS NOT NULL
GROUP BY pit_stop
