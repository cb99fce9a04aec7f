"""Model-agnostic explanations: permutation importance and Shapley values."""

from __future__ import annotations

import math
import random
from collections.abc import Sequence

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    avg,
    coalesce,
    col,
    count,
    explode,
    first,
    get,
    inline,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from stintwise.errors import DataCheckError
from stintwise.functions.keys import SEED, seeded_hash
from stintwise.models.ensembles import read_tree_nodes
from stintwise.models.families import with_score
from stintwise.models.leaf_masks import LeafMasks
from stintwise.models.preprocessing import FEATURE_VECTOR, vector_feature_names
from stintwise.operators.frames import (
    struct_array_literal,
    create_literal_df,
    task_count,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.shipping import ship_package

# Target laps per permutation bucket. Small buckets spread the scoring evenly across tasks.
RING_LAPS = 1000
MAX_BACKGROUND_LAPS = 1000
ADDITIVITY_TOLERANCE = 1e-9


def _build_leaf_masks(
    spark: SparkSession, model: Transformer, features: Sequence[str]
) -> LeafMasks | None:
    """Return fast-scoring leaf masks for a GBT pipeline on exactly ``features``, else ``None``."""
    classifier = model.stages[-1] if isinstance(model, PipelineModel) else None
    if not isinstance(classifier, GBTClassificationModel):
        return None
    vector_features = vector_feature_names(model)
    if not vector_features or sorted(vector_features) != sorted(features):
        return None
    ship_package(spark)
    return LeafMasks.of(
        vector_features, read_tree_nodes(spark, classifier), classifier.treeWeights
    )


def _is_correct(score: Column, label: str) -> Column:
    return ((score > 0.5) == (col(label) == 1)).cast("int")


def _encode_laps(
    model: Transformer, masks: LeafMasks, laps: DataFrame, label: str
) -> DataFrame:
    predictions_df = model.transform(laps).select(
        "id",
        (col(label) == 1).cast("int").alias("is_one"),
        _is_correct(vector_to_array("probability")[1], label).alias("was_right"),
        vector_to_array(FEATURE_VECTOR).alias("values"),
    )
    template_df = predictions_df.drop("values").withColumn(
        "codes", lit(None).cast("binary")
    )
    return predictions_df.mapInArrow(masks.with_codes, template_df.schema)


def _permutation_losses(
    model: Transformer, paired_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    changed = [
        when(~col(name).eqNullSafe(col("donor")[name]), name) for name in features
    ]
    permuted_df = paired_df.withColumn(
        "feature", explode(array_compact(array(*changed)))
    )
    permuted_df = permuted_df.withColumns(
        {
            name: when(col("feature") == name, col("donor")[name]).otherwise(col(name))
            for name in features
        }
    )
    loss = col("was_right") - _is_correct(col("y_score"), label)
    return with_score(model, permuted_df).select(
        "feature", "repeat", loss.alias("lost")
    )


def permutation_importances(
    model: Transformer,
    laps: DataFrame,
    features: Sequence[str],
    label: str,
    n_repeats: int = 10,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in accuracy when each feature in turn is permuted across all laps.

    Each repeat hashes the laps into randomly ordered buckets of bounded size and shifts the values
    cyclically by one row within each bucket. This permutes the whole column without a join, and
    every other lap is an equally likely donor. Laps whose value is unchanged cannot change their
    prediction and are not rescored. Gradient-boosted models are scored using their leaf masks.
    """
    spark = laps.sparkSession
    if masks := _build_leaf_masks(spark, model, features):
        baseline_df = _encode_laps(model, masks, laps, label)
        values = col("codes")
    else:
        is_correct = _is_correct(col("y_score"), label).alias("was_right")
        baseline_df = with_score(model, laps).select("id", *features, label, is_correct)
        values = struct(*features)
    baseline_df = materialize(baseline_df)
    n_laps, base_accuracy = baseline_df.agg(count("*"), avg("was_right")).first()

    sort_key = seeded_hash(seed, "repeat", "id")
    n_buckets = math.ceil((n_laps + 1) / RING_LAPS)
    window = Window.partitionBy("ring").orderBy("seat", "id")
    bucket_id = col("repeat").cast("bigint") * n_buckets + pmod(
        sort_key, lit(n_buckets)
    )
    paired_df = (
        baseline_df.repartition(task_count(spark, n_laps), "id")
        .withColumn("repeat", explode(lit(list(range(n_repeats)))))
        .withColumns({"seat": sort_key, "ring": bucket_id})
        .repartition(task_count(spark, n_laps * n_repeats), "ring")
        .withColumn(
            "donor", coalesce(lead(values).over(window), first(values).over(window))
        )
    )
    if masks:
        labeled_df = paired_df.dropna(subset="is_one").drop("id", "seat", "ring")
        losses_df = labeled_df.mapInArrow(
            masks.losses, "feature string, repeat int, lost bigint"
        )
    else:
        losses_df = _permutation_losses(model, paired_df, features, label)
    zero_losses_df = create_literal_df(
        spark,
        [
            {"feature": f, "repeat": i, "lost": 0}
            for f in features
            for i in range(n_repeats)
        ],
        "feature string, repeat int, lost int",
    )
    return (
        losses_df.unionByName(zero_losses_df)
        .groupBy("feature", "repeat")
        .agg(F.sum("lost").alias("lost"))
        .groupBy("feature")
        .agg(
            lit(n_laps).cast("bigint").alias("n_laps"),
            lit(n_repeats).alias("n_repeats"),
            lit(base_accuracy).cast("double").alias("base_accuracy"),
            try_divide(avg("lost"), lit(n_laps)).alias("importance_mean"),
            try_divide(stddev_pop("lost"), lit(n_laps)).alias("importance_std"),
        )
    )


def _antithetic_permutations(
    background_df: DataFrame, n_permutations: int, seed: int
) -> Column:
    """Build an array of random feature permutations and their reverses for each background lap."""
    background_rows = background_df.take(MAX_BACKGROUND_LAPS + 1)
    if not 0 < len(background_rows) <= MAX_BACKGROUND_LAPS:
        raise DataCheckError(
            f"the background must have 1 to {MAX_BACKGROUND_LAPS} laps"
        )
    rng = random.Random(seed)
    features = background_df.columns
    samples = []
    for row in sorted(background_rows, key=repr):
        for _ in range(n_permutations):
            permutation = rng.sample(features, len(features))
            for order in (permutation, permutation[::-1]):
                samples.append(
                    {"walk": len(samples), "start": row.asDict(), "order": order}
                )
    lap_schema = background_df.schema.simpleString()
    return struct_array_literal(
        samples, f"walk int, start {lap_schema}, order array<string>"
    )


def shapley_values(
    model: Transformer,
    laps: DataFrame,
    background_df: DataFrame,
    features: Sequence[str],
    n_permutations: int = 1,
    seed: int = SEED,
) -> DataFrame:
    """Estimate the Shapley ``attribution`` per lap ``id`` and ``feature`` by permutation sampling.

    Starting from a background lap, features are replaced one at a time with the explained lap's
    values, and each is credited with the resulting change in probability. Every background lap uses
    ``n_permutations`` random permutations and their reverses. The marginal contributions sum to the
    total change, so ``base_value`` plus a lap's attributions equals the model's ``score``. This
    additivity is validated.
    """
    permutations = _antithetic_permutations(
        background_df.select(*features), n_permutations, seed
    )
    base_value = with_score(model, background_df).agg(avg("y_score")).first()[0]

    # Repartition explicitly: each lap explodes into about 1,000 rows, which Spark cannot infer
    # from the input size.
    cores = laps.sparkSession.sparkContext.defaultParallelism
    scored_df = with_score(model, laps.select("id", *features), "score").repartition(
        cores, "id"
    )
    steps_df = scored_df.select("*", inline(permutations)).withColumn(
        "step", explode(sequence(lit(0), lit(len(features))))
    )

    def mask_feature(name: str) -> Column:
        in_coalition = array_position("order", name) <= col("step")
        return when(in_coalition, col(name)).otherwise(col("start")[name]).alias(name)

    added_feature = get("order", col("step") - 1).alias("feature")
    step_scores_df = with_score(
        model,
        steps_df.select(
            "id", "score", "walk", "step", added_feature, *map(mask_feature, features)
        ),
    )
    previous_score = lag("y_score").over(
        Window.partitionBy("id", "walk").orderBy("step")
    )
    attributions_df = materialize(
        step_scores_df.withColumn("change", col("y_score") - previous_score)
        .filter(col("step") > 0)
        .groupBy("id", "feature", "score")
        .agg(avg("change").alias("attribution"), lit(base_value).alias("base_value"))
    )

    totals_df = attributions_df.groupBy("id", "score").agg(
        F.sum("attribution").alias("total")
    )
    additivity_error = col("score") - base_value - col("total")
    if not totals_df.filter(F.abs(additivity_error) > ADDITIVITY_TOLERANCE).isEmpty():
        raise DataCheckError("the explained scores differ from the model's own")
    return attributions_df
