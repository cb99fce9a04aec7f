WITH laps AS (
    SELECT *, dense_rank() OVER (ORDER BY race, race_year) AS event,
        if(race_year = 2024, 'validation', 'training') AS split_side
    FROM $labelled_laps
    WHERE race_year <> 2025
), training AS (
    SELECT * FROM laps WHERE split_side = 'training'
), counted AS (
    SELECT id, split_side, tyre_life,
        (SELECT count(*) FROM training WHERE event <> own.event) AS peers,
        (SELECT avg(pit_next_lap) FROM training WHERE event <> own.event) AS peer_rate,
        (SELECT count(*) FROM training WHERE event <> own.event AND driver = own.driver) AS alike,
        (SELECT avg(pit_next_lap) FROM training WHERE event <> own.event AND driver = own.driver)
            AS alike_rate,
        (SELECT avg(tyre_life) FROM training WHERE event <> own.event AND compound = own.compound)
            AS typical_tyre_life
    FROM laps AS own
)
SELECT id, split_side, alike AS driver_laps, alike / nullif(peers, 0) AS driver_share,
    coalesce(alike_rate, peer_rate) AS driver_pit_rate, typical_tyre_life,
    tyre_life / nullif(typical_tyre_life, 0) AS relative_tyre_life
FROM counted
