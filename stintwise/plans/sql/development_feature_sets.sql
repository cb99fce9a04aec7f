WITH laps AS (SELECT 'train' AS side, * FROM $train_laps)
SELECT id, race || '|' || race_year AS event_key, lap_number, tyre_life, stint, track_position,
    pit_stop, compound, pit_stops_so_far, recomputed_stint, laptime_delta_prev,
    laps_since_last_pit, pit_next_lap
FROM $lap_features
WHERE race_year <> 2025 AND pit_next_lap IN (0, 1)
