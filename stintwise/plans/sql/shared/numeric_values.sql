-- Each row of `laps` once per numeric column, as `feature` and `x`.
SELECT *,
    unnest(['race_year', 'pit_stop', 'lap_number', 'stint', 'tyre_life', 'track_position',
        'lap_time_s', 'lap_time_delta', 'cumulative_degradation', 'race_progress',
        'position_change']) AS feature,
    unnest([race_year, pit_stop, lap_number, stint, tyre_life, track_position, lap_time_s,
        lap_time_delta, cumulative_degradation, race_progress, position_change]) AS x
FROM laps
