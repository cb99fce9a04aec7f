SELECT side, column_name, data_type, count(*) AS n_rows, count(DISTINCT cell) AS n_unique,
    round_even(1e6 * (count(*) - count(cell)) / count(*), 0) / 1e4 AS pct_missing,
    round_even(1e6 * count(DISTINCT cell) / count(*), 0) / 1e4 AS pct_unique
FROM $stored_cells
GROUP BY ALL
