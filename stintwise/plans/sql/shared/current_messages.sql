WITH raw_laps AS (
    SELECT *,
        count(*) OVER (PARTITION BY id) AS n_messages,
        min(received_at) OVER (PARTITION BY id) AS first_received_at
    FROM lap_feed
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY revision DESC, message_id DESC) = 1
)
SELECT * FROM $finite_laps
