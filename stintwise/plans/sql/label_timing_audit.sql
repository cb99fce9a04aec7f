WITH laps AS (SELECT * FROM $train_laps), flagged AS (
    SELECT race_year, lap_offset, pit_next_lap AS stops_next, (
        SELECT max(later.pit_stop) FROM laps AS later
        WHERE later.pit_stop IN (0, 1) AND later.driver = own.driver AND later.race = own.race
            AND later.race_year = own.race_year AND later.lap_number = own.lap_number + lap_offset
    ) AS flag
    FROM (SELECT *, unnest([0, 1, 2]) AS lap_offset FROM laps WHERE pit_next_lap IN (0, 1)) AS own
)
SELECT race_year, lap_offset, count(*) AS n_laps, count(flag) AS n_compared,
    count(*) FILTER (stops_next = 1 AND flag = 1) AS n_both,
    count(*) FILTER (stops_next = 1 AND flag = 0) AS n_label_only,
    count(*) FILTER (stops_next = 0 AND flag = 1) AS n_flag_only,
    avg((stops_next = flag)::INT) AS agreement
FROM flagged
GROUP BY ALL
