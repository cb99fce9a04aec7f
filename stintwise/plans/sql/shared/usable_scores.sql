SELECT DISTINCT *, (y_score >= 0.5)::INT AS y_pred
FROM model_scores
WHERE y_true IN (0, 1) AND isfinite(y_score)
