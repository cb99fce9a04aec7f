-- Every training lap with the change of some columns since the previous row of its sequence.
SELECT *,
    lap_number - lag(lap_number) OVER car AS lap_step,
    stint - lag(stint) OVER car AS stint_step,
    race_progress - lag(race_progress) OVER car AS progress_step,
    track_position - lag(track_position) OVER car AS position_step,
    lap_time_s - lag(lap_time_s) OVER car AS time_step,
    tyre_life - lag(tyre_life) OVER car AS tyre_step,
    cumulative_degradation - lag(cumulative_degradation) OVER car AS degradation_step
FROM $train_laps
WINDOW car AS (PARTITION BY driver, race, race_year ORDER BY lap_number, id)
