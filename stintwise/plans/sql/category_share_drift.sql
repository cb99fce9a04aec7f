WITH counts AS (
    SELECT dimension, category, count(*) FILTER (side = 'train') AS n_train,
        count(*) FILTER (side = 'test') AS n_test
    FROM (
        SELECT side, unnest(['compound', 'race']) AS dimension, unnest([compound, race]) AS category
        FROM $both_sides
    )
    WHERE category IS NOT NULL
    GROUP BY ALL
), shares AS (
    SELECT *,
        n_train / greatest(sum(n_train) OVER (PARTITION BY dimension), 1) AS share_train,
        n_test / greatest(sum(n_test) OVER (PARTITION BY dimension), 1) AS share_test
    FROM counts
)
SELECT *, abs(share_train - share_test) AS abs_diff,
    max(abs(share_train - share_test)) OVER (PARTITION BY dimension) AS max_abs_diff
FROM shares
