WITH vocabulary AS (
    SELECT coalesce(list(DISTINCT compound ORDER BY compound), []) AS entries
    FROM $labelled_laps
    WHERE race_year <> 2025 AND compound IS NOT NULL
)
SELECT id, compound,
    coalesce(array_to_string(list_transform(entries, lambda e: if(e = compound, '1', '0')), ''), '')
        AS one_hot,
    if(list_contains(entries, compound), compound, entries[1]) AS decoded_compound,
    coalesce(list_contains(entries, compound), false) AS round_trip_ok
FROM $test_laps, vocabulary
