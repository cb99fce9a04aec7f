WITH laps AS (SELECT 'test' AS side, * FROM $merge_lap_corrections),
touched AS (
    SELECT driver, race, race_year FROM laps_test WHERE id IN (SELECT id FROM lap_feed)
    UNION
    SELECT driver, race, race_year FROM laps WHERE id IN (SELECT id FROM lap_feed)
)
SELECT id, driver, race, race_year, lap_number, lap_time_capped, pit_stops_so_far,
    recomputed_stint, laptime_delta_prev, laptime_roll_mean_3, laps_since_last_pit
FROM $lap_features JOIN touched USING (driver, race, race_year)
