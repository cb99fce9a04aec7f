WITH laps AS (SELECT 'feed' AS side, * FROM $current_messages)
SELECT id, driver, race, race_year, lap_number, lap_time_capped, pit_stops_so_far,
    recomputed_stint, laptime_delta_prev, laptime_roll_mean_3, laps_since_last_pit
FROM $lap_features
