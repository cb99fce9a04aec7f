"""Training, validation, tuning, stacking and explainability for Spark ML classifiers."""
