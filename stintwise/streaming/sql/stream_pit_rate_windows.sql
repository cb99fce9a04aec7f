SELECT race, race_year, to_timestamp(epoch_us(completed_at) // 600000000 * 600) AS window_start,
    count(*) AS n_laps, count(*) FILTER (pit_stop = 1) AS n_stops,
    count(*) FILTER (pit_stop = 1) / count(*) AS stop_rate,
    avg(if(lap_time_s > 150, 150, lap_time_s)) AS mean_capped_time
FROM $current_messages
WHERE completed_at IS NOT NULL
GROUP BY ALL
