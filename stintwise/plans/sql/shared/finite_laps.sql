-- The rows of `raw_laps` with NaN and infinities as null.
SELECT * REPLACE (
    if(isfinite(tyre_life), tyre_life, NULL) AS tyre_life,
    if(isfinite(lap_time_s), lap_time_s, NULL) AS lap_time_s,
    if(isfinite(lap_time_delta), lap_time_delta, NULL) AS lap_time_delta,
    if(isfinite(cumulative_degradation), cumulative_degradation, NULL) AS cumulative_degradation,
    if(isfinite(race_progress), race_progress, NULL) AS race_progress,
    if(isfinite(position_change), position_change, NULL) AS position_change
)
FROM raw_laps
