"""Out-of-event categorical encodings, computed from the training laps of all other events.

Laps in the same event share race incidents, so including them in an encoding would leak labels.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from stintwise.operators.frames import join_group_summary
from stintwise.sources.schemas import EVENT_COLUMNS, LABEL
from stintwise.sources.scratch import materialize


def _category_event_key(category: Column) -> Column:
    # Struct keys compare equal even when their fields are null, which makes the join null-safe.
    return struct(struct(category.alias("value")).alias("category"), *EVENT_COLUMNS)


def _out_of_event_sums(
    laps: DataFrame,
    category: Column,
    is_training: Column,
    measures: Mapping[str, Column],
) -> DataFrame:
    """Compute category training sums excluding each event, keyed by (category, event) ``cell``."""
    sums = [
        zeroifnull(F.sum(when(is_training, expr))).alias(name)
        for name, expr in measures.items()
    ]
    event_sums = materialize(
        laps.groupBy(_category_event_key(category).alias("cell")).agg(
            count("*").alias("n_laps"), *sums
        )
    ).withColumn("category", col("cell.category"))
    totals = event_sums.groupBy("category").agg(
        count("*").alias("n_cells"),
        *[F.sum(name).alias(f"all_{name}") for name in measures],
    )
    return materialize(
        join_group_summary(
            event_sums, materialize(totals), ["category"], "n_cells"
        ).select(
            "cell",
            "n_laps",
            *[(col(f"all_{name}") - col(name)).alias(name) for name in measures],
        )
    )


def with_out_of_event_encodings(laps: DataFrame, is_training: Column) -> DataFrame:
    """Add driver frequency and pit rate encodings, and tyre life relative to the compound mean.

    A driver with no training laps in other events falls back to the overall out-of-event pit rate.
    ``laps`` is scanned several times.
    """
    one = lit(1)
    label = col(LABEL)
    tyre_life = col("tyre_life")
    tyre_measures = {
        "worn": tyre_life.isNotNull().cast("int"),
        "nonzero": (tyre_life != 0).cast("int"),
        "wear": tyre_life,
    }
    enriched_df = laps
    for category, measures in (
        (lit(True), {"peers": one, "stops": label}),
        (col("compound"), tyre_measures),
        (col("driver"), {"driver_laps": one, "driver_stops": label}),
    ):
        sums = _out_of_event_sums(laps, category, is_training, measures)
        keyed_df = enriched_df.withColumn("cell", _category_event_key(category))
        enriched_df = join_group_summary(keyed_df, sums, ["cell"], "n_laps")

    # Subtracting an event can leave floating-point error when the out-of-event sum should be 0.
    tyre_life_sum = when(col("nonzero") > 0, col("wear")).otherwise(0.0)
    mean_tyre_life = when(
        col("compound").isNotNull(), try_divide(tyre_life_sum, "worn")
    )
    pit_rates = try_divide("driver_stops", "driver_laps"), try_divide("stops", "peers")
    return enriched_df.select(
        *laps.columns,
        "driver_laps",
        try_divide("driver_laps", "peers").alias("driver_share"),
        coalesce(*pit_rates).alias("driver_pit_rate"),
        mean_tyre_life.alias("typical_tyre_life"),
        try_divide(tyre_life, mean_tyre_life).alias("relative_tyre_life"),
    )
