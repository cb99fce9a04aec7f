SELECT column_name, spacing, count(*) AS n_compared,
    count(*) FILTER (abs(miss) > 0.0005) AS n_mismatched,
    n_mismatched / n_compared AS mismatch_share
FROM (
    SELECT if(lap_step = 1, 'consecutive', 'other') AS spacing,
        unnest(['position_change', 'lap_time_delta']) AS column_name,
        unnest([position_change - position_step, lap_time_delta - time_step]) AS miss
    FROM $lap_changes
)
WHERE miss IS NOT NULL
GROUP BY column_name, spacing
