SELECT label_class, count(*) AS n_laps, count(*) / sum(count(*)) OVER () AS lap_share
FROM (
    SELECT CASE WHEN pit_next_lap = 0 THEN 'negative' WHEN pit_next_lap = 1 THEN 'positive'
        WHEN pit_next_lap IS NULL THEN 'missing' ELSE 'invalid' END AS label_class
    FROM $train_laps
)
GROUP BY label_class
