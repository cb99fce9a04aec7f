WITH laps AS $train_laps,
cells AS (SELECT id, feature, x FROM $numeric_values)
SELECT a.feature AS feature_a, b.feature AS feature_b, count(a.x + b.x) AS n_laps,
    nullif(corr(a.x, b.x), 'nan') AS pearson_r,
    coalesce(abs(pearson_r) > 0.7, false) AS is_strong
FROM cells a JOIN cells b ON a.id = b.id AND a.feature < b.feature
GROUP BY a.feature, b.feature
