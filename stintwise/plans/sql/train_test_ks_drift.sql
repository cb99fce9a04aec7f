WITH laps AS $both_sides,
shares AS (
    SELECT feature,
        count(x) FILTER (side = 'train') OVER whole AS n_train,
        count(x) FILTER (side = 'test') OVER whole AS n_test,
        count(x) FILTER (side = 'train') OVER (whole ORDER BY x) AS train_so_far,
        count(x) FILTER (side = 'test') OVER (whole ORDER BY x) AS test_so_far
    FROM $numeric_values
    WINDOW whole AS (PARTITION BY feature)
), gaps AS (
    SELECT feature, n_train, n_test,
        max(abs(train_so_far / nullif(n_train, 0) - test_so_far / nullif(n_test, 0))) AS ks_stat,
        ks_stat * sqrt(n_train * n_test / nullif(n_train + n_test, 0)) AS z
    FROM shares
    GROUP BY feature, n_train, n_test
), series AS (
    SELECT *, 2 * list_sum(
        list_transform(range(1, 5001), lambda k: pow(-1, k - 1) * exp(-2 * k * k * z * z))) AS p
    FROM gaps
)
SELECT feature, n_train, n_test, ks_stat,
    CASE WHEN z < 0.01 THEN 1 WHEN p < 1e-300 THEN 0 ELSE p END AS p_value
FROM series
