SELECT *, NULL::INT AS revision, 'kept' AS merge_action
FROM $test_laps
WHERE id NOT IN (SELECT id FROM lap_feed)
UNION ALL BY NAME
SELECT * EXCLUDE (message_id, received_at, completed_at, n_messages, first_received_at),
    if(id IN (SELECT id FROM laps_test), 'updated', 'inserted') AS merge_action
FROM $current_messages
