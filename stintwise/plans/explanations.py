"""Explainability jobs for the saved model. They use development laps only, never the holdout."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, row_number

from stintwise.models.explain import permutation_importances, shapley_values
from stintwise.models.families import with_score
from stintwise.operators.error_analysis import select_example_laps
from stintwise.operators.feature_sets import FULL_FEATURES
from stintwise.operators.sampling import stratified_sample, uniform_sample
from stintwise.plans.splits import BACKGROUND_LAPS, EXPLAINED_LAPS
from stintwise.plans.study import Study, run_tags
from stintwise.sources.run_log import RunEntry
from stintwise.sources.schemas import DRIFT_YEAR, LABEL
from stintwise.sources.scratch import materialize

logger = logging.getLogger(__name__)

N_REPEATS = 10
N_REPORTED_FEATURES = 5


def _log_explanation(
    study: Study, run_name: str, family: str, params: dict, metrics: dict
) -> None:
    tags = run_tags("explanation", family, validation="development_laps")
    study.run_log.log([RunEntry(run_name, tags, params, metrics)])


def permutation_importance(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    n_repeats: int = N_REPEATS,
) -> DataFrame:
    """Rank features by the drop in the saved model's accuracy when each one is permuted."""
    study = Study.with_model(spark, data_dir, work_dir)
    model = study.final_model()
    importances = permutation_importances(
        model.pipeline, study.development_laps(), FULL_FEATURES, LABEL, n_repeats
    )
    rank = row_number().over(Window.orderBy(desc("importance_mean"), "feature"))
    ranked = study.workspace.publish(
        "permutation_importance", importances.withColumn("importance_rank", rank)
    )
    top_features = ranked.orderBy("importance_rank").take(N_REPORTED_FEATURES)
    metrics = {f"importance_{row.feature}": row.importance_mean for row in top_features}
    logger.info("most important features: %s", metrics)
    params = {"n_repeats": n_repeats}
    _log_explanation(study, "permutation_importance", model.family, params, metrics)
    return ranked


def shapley_attributions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    size: int = EXPLAINED_LAPS,
) -> DataFrame:
    """Compute Shapley values for a stratified lap sample and rank features by mean magnitude."""
    study = Study.with_model(spark, data_dir, work_dir)
    model = study.final_model()
    laps = materialize(study.development_laps())
    sample = materialize(stratified_sample(laps, size))
    background = materialize(uniform_sample(laps, BACKGROUND_LAPS))
    attributions = shapley_values(model.pipeline, sample, background, FULL_FEATURES)

    ranking = study.workspace.publish(
        "shapley_importance",
        attributions.groupBy("feature")
        .agg(avg(F.abs("attribution")).alias("mean_abs_attribution"))
        .orderBy(desc("mean_abs_attribution"), "feature"),
    )
    sample_sizes = {
        "sample_size": sample.count(),
        "background_size": background.count(),
    }
    _log_explanation(study, "shapley_attributions", model.family, sample_sizes, {})
    return (
        attributions.join(sample.select("id", LABEL, "draw_no"), "id")
        .join(ranking, "feature")
        .select(
            LABEL,
            "draw_no",
            "feature",
            "id",
            "attribution",
            "base_value",
            "score",
            "mean_abs_attribution",
        )
    )


def shapley_local_examples(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute Shapley values for one confident true positive and one drift-season error."""
    study = Study.with_model(spark, data_dir, work_dir)
    model = study.final_model()
    laps = materialize(study.development_laps())
    scores = with_score(model.pipeline, laps).withColumns(
        {"run_name": lit(model.version), "fold_idx": lit(0), "y_true": col(LABEL)}
    )
    examples = materialize(
        select_example_laps(scores, DRIFT_YEAR).withColumnRenamed("y_true", LABEL)
    )
    background = materialize(uniform_sample(laps, BACKGROUND_LAPS))
    example_laps = laps.join(examples, "id", "left_semi")
    attributions = shapley_values(
        model.pipeline, example_laps, background, FULL_FEATURES
    )
    explanations = attributions.join(examples, "id").select(
        "example",
        "feature",
        "id",
        "race_year",
        LABEL,
        "score",
        "base_value",
        "attribution",
    )
    return study.workspace.publish("shapley_examples", explanations)
