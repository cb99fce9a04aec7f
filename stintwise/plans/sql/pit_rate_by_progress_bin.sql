WITH laps AS (SELECT * FROM $labelled_laps WHERE race_progress IS NOT NULL),
bins AS (
    SELECT i::INT AS bin_no, lo + (i - 1) * ((hi - lo) / 10) AS lower_edge,
        if(i = 10, hi, lo + i * ((hi - lo) / 10)) AS upper_edge
    FROM (SELECT min(race_progress) AS lo, max(race_progress) AS hi FROM laps), range(1, 11) t(i)
), binned AS (
    SELECT id, pit_next_lap, min(bin_no) AS bin_no
    FROM laps JOIN bins ON race_progress <= upper_edge
    GROUP BY id, pit_next_lap
)
SELECT bin_no, lower_edge, upper_edge, count(*) AS n_laps, sum(pit_next_lap)::BIGINT AS n_positive,
    avg(pit_next_lap) AS pit_next_rate
FROM binned JOIN bins USING (bin_no)
GROUP BY ALL
