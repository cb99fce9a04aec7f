SELECT lap_step, count(*) AS n_pairs, count(DISTINCT (driver, race, race_year)) AS n_sequences,
    count(*) / sum(count(*)) OVER () AS pair_share
FROM $lap_changes
WHERE lap_step IS NOT NULL
GROUP BY lap_step
