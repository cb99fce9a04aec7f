WITH laps AS $labelled_laps
SELECT race, race_year, count(*) AS n_laps, count(DISTINCT driver) AS n_drivers,
    avg(pit_next_lap) AS pit_next_rate,
    (SELECT avg(pit_next_lap) FROM laps WHERE race_year = here.race_year) AS season_rate,
    (SELECT avg(pit_next_lap) FROM laps WHERE race = here.race AND race_year <> here.race_year)
        AS other_years_rate
FROM laps AS here
GROUP BY race, race_year
