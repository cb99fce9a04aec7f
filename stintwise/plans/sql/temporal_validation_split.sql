SELECT id, race || '|' || race_year AS event_key, pit_next_lap,
    if(race_year = 2024, 'validation', 'training') AS split_side
FROM $labelled_laps
WHERE race_year <> 2025
