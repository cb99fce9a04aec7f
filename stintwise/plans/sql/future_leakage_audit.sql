WITH halves AS (
    SELECT *, row_number() OVER (whole ORDER BY lap_number, id) > ceil(count(*) OVER whole / 2)
        AS is_future
    FROM $train_laps
    WINDOW whole AS (PARTITION BY driver, race, race_year)
), laps AS (
    SELECT 'original' AS side, * FROM halves
    UNION ALL
    SELECT 'stand_in' AS side, * REPLACE (
        if(is_future, 999, lap_time_s) AS lap_time_s,
        if(is_future, 0, tyre_life) AS tyre_life,
        if(is_future, 1, pit_stop) AS pit_stop
    )
    FROM halves
), cells AS (
    SELECT id, is_future,
        unnest(['lap_time_capped', 'pit_stops_so_far', 'recomputed_stint', 'laptime_delta_prev',
            'laptime_roll_mean_3', 'laps_since_last_pit', 'laptime_roll_mean_5',
            'pit_stops_rate_last3', 'next_lap_time']) AS feature,
        unnest([lap_time_capped, pit_stops_so_far, recomputed_stint, laptime_delta_prev,
            laptime_roll_mean_3, laps_since_last_pit, laptime_roll_mean_5, pit_stops_rate_last3,
            next_lap_time]) AS x
    FROM $lap_features
), compared AS (
    SELECT feature, is_future, count(x) = 1 OR max(x) - min(x) > 1e-9 AS changed
    FROM cells
    GROUP BY id, feature, is_future
)
SELECT feature, count(*) FILTER (NOT is_future) AS n_past, count(*) FILTER (is_future) AS n_future,
    count(*) FILTER (changed AND NOT is_future) AS n_past_changed,
    count(*) FILTER (changed AND is_future) AS n_future_changed, n_past_changed > 0 AS leaks
FROM compared
GROUP BY feature
