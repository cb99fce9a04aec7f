SELECT column_name, count(*) FILTER (pit_stop = 1) AS n_stops,
    count(step) FILTER (pit_stop = 1) AS n_compared,
    count(*) FILTER (pit_stop = 1 AND step < 0) AS n_resets,
    n_resets / nullif(n_compared, 0) AS reset_share
FROM (
    SELECT pit_stop, unnest(['tyre_life', 'cumulative_degradation']) AS column_name,
        unnest([tyre_step, degradation_step]) AS step
    FROM $lap_changes
)
GROUP BY column_name
