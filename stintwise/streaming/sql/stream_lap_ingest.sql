SELECT id, message_id, revision, completed_at,
    * EXCLUDE (id, message_id, revision, completed_at, received_at)
FROM $current_messages
