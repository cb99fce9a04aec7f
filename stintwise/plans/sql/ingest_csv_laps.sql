WITH accepted AS (
    SELECT delivery_id, side, row_no, map(list(name), list(field)) AS f
    FROM $delivered_fields
    GROUP BY delivery_id, side, row_no
    HAVING bool_and(is_whole AND is_valid AND (name <> 'id' OR field IS NOT NULL))
)
SELECT delivery_id, side, row_no, f['id']::BIGINT AS id, f['driver'] AS driver,
    f['compound'] AS compound, f['race'] AS race, f['race_year']::INT AS race_year,
    f['pit_stop']::INT AS pit_stop, f['lap_number']::INT AS lap_number, f['stint']::INT AS stint,
    f['tyre_life']::DOUBLE AS tyre_life, f['track_position']::INT AS track_position,
    f['lap_time_s']::DOUBLE AS lap_time_s, f['lap_time_delta']::DOUBLE AS lap_time_delta,
    f['cumulative_degradation']::DOUBLE AS cumulative_degradation,
    f['race_progress']::DOUBLE AS race_progress, f['position_change']::DOUBLE AS position_change,
    f['pit_next_lap']::INT AS pit_next_lap
FROM accepted
