SELECT 'train' AS side, * FROM $train_laps
UNION ALL BY NAME
SELECT 'test' AS side, * FROM $test_laps
