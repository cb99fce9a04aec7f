WITH cells AS (
    SELECT id, if(event_key LIKE '%|2024', 'validation', 'training') AS split_side,
        unnest(range(9)) AS place,
        unnest([lap_number, tyre_life, stint, track_position, pit_stop, pit_stops_so_far,
            recomputed_stint, laptime_delta_prev, laps_since_last_pit]) AS x
    FROM $development_feature_sets
), medians AS (
    SELECT place, median(x) FILTER (split_side = 'training') AS middle FROM cells GROUP BY place
), filled AS (
    SELECT id, split_side, place, coalesce(x, middle, 0) AS x FROM cells JOIN medians USING (place)
), moments AS (
    SELECT place, avg(x) AS center, if(min(x) = max(x), 1, stddev_pop(x)) AS spread
    FROM filled
    WHERE split_side = 'training'
    GROUP BY place
), scaled AS (
    SELECT id, split_side, list((x - center) / spread ORDER BY place) AS z
    FROM filled JOIN moments USING (place)
    GROUP BY ALL
)
SELECT id, split_side, z[1] AS lap_number, z[2] AS tyre_life, z[3] AS stint,
    z[4] AS track_position, z[5] AS pit_stop, z[6] AS pit_stops_so_far, z[7] AS recomputed_stint,
    z[8] AS laptime_delta_prev, z[9] AS laps_since_last_pit
FROM scaled
