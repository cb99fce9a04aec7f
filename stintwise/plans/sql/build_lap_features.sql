WITH laps AS $both_sides
SELECT side, id, lap_time_capped, pit_stops_so_far, recomputed_stint, laptime_delta_prev,
    laptime_roll_mean_3, laps_since_last_pit
FROM $lap_features
