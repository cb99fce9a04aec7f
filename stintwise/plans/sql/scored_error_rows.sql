SELECT run_name, id, fold_idx, lap.race, lap.race_year, compound, stint, track_position,
    race_progress, y_true, y_score, y_pred, (y_pred <> y_true)::INT AS is_error,
    least(greatest(y_score, 0), 1) AS confidence
FROM $usable_scores JOIN $train_laps AS lap USING (id)
