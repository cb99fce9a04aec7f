SELECT * FROM $train_laps WHERE pit_next_lap IN (0, 1)
