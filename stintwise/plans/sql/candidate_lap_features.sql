WITH laps AS (SELECT 'train' AS side, * FROM $train_laps)
SELECT id, laptime_roll_mean_5, pit_stops_rate_last3 FROM $lap_features
