SELECT * FROM (
    SELECT pit_next_lap, pit_stop,
        unnest(['race_year', 'race', 'compound', 'driver']) AS dimension,
        unnest([race_year::VARCHAR, race, compound, driver]) AS category
    FROM $labelled_laps
)
WHERE category IS NOT NULL
