"""Training and validation splits of laps, deterministic for a given seed."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    when,
    zip_with,
)

from stintwise.errors import DataCheckError
from stintwise.functions.keys import SEED, seeded_hash
from stintwise.operators.checks import require_columns
from stintwise.operators.frames import join_group_summary
from stintwise.operators.ordered import (
    POSITION,
    GroupWindows,
    apply_group_windows,
    with_shuffled_position,
)
from stintwise.sources.schemas import EVENT_COLUMNS, LABEL
from stintwise.sources.scratch import materialize

N_FOLDS = 5
# Maximum number of batches (one group per fold each) in a block, which a single task assigns.
HANDS_PER_DECK = 500


def with_row_folds(
    laps: DataFrame, label_col: str = LABEL, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Add a random, stratified ``fold_idx``; fold sizes differ by at most one within each label.

    Laps from the same event end up in every fold, which inflates validation scores. Use this split
    as a baseline for comparison, not for model selection.
    """
    numbered_df = with_shuffled_position(laps, [label_col], "id", seed, "fold_idx")
    return numbered_df.withColumn(
        "fold_idx", ((col("fold_idx") - 1) % n_folds).cast("int")
    )


def with_group_folds(
    laps: DataFrame,
    group_columns: Sequence[str] = EVENT_COLUMNS,
    label_col: str = LABEL,
    n_folds: int = N_FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Add a stratified group k-fold ``fold_idx`` that keeps each group in a single fold.

    Groups are ranked by positive count and split into batches of ``n_folds``. Each fold gets one
    group per batch, which balances the positives; the assignment within a batch balances the
    negatives. For either label, fold counts differ by at most the largest count in any one group.
    """
    require_columns(laps, [*group_columns, label_col])
    laps = laps.withColumn("_members", struct(*group_columns))
    group_sizes = laps.groupBy("_members").agg(
        count("*").alias("n_laps"),
        count_if(col(label_col) == 1).alias("positives"),
        lit(0).alias("all_groups"),
    )

    def add_group_index(df: DataFrame, windows: GroupWindows) -> DataFrame:
        return df.withColumn("card", col(POSITION) - 1)

    sort_order = [desc("positives"), desc("n_laps")]
    groups = materialize(
        apply_group_windows(
            group_sizes, ["all_groups"], sort_order, "_members", add_group_index
        )
    )
    weights = groups.select("card", (col("n_laps") - col("positives")).alias("weight"))
    assignments = _assign_balanced_folds(weights, groups.count(), n_folds, seed)
    folds = groups.join(assignments, "card").select(
        "_members", "n_laps", col("pile").alias("fold_idx")
    )
    return join_group_summary(laps, materialize(folds), ["_members"], "n_laps").drop(
        "_members"
    )


def _assign_balanced_folds(
    items: DataFrame, n_items: int, n_folds: int, seed: int
) -> DataFrame:
    """Greedily assign each item (``card``, a 0-based index) to a fold (``pile``) by ``weight``.

    Items in a batch (``hand``) go to distinct folds: the heaviest item to the lightest fold, and so
    on, which keeps fold totals within one item's weight of each other. Blocks of batches (``deck``)
    are assigned in parallel and then merged recursively, treating each block's folds as one batch.
    """
    n_blocks = math.ceil(n_items / (n_folds * HANDS_PER_DECK))
    # The collected arrays are bounded: ``n_folds`` items per batch and ``HANDS_PER_DECK`` batches
    # per block.
    batches = items.groupBy(expr(f"card div {n_folds}").alias("hand")).agg(
        sort_array(collect_list(struct("weight", "card")), asc=False).alias("cards")
    )
    # Assign the batch with the largest groups first, so later batches can offset its imbalance.
    sortable_batch = struct(col("hand") > 0, seeded_hash(seed, "hand"), "cards")
    blocks = batches.groupBy(expr(f"hand div {HANDS_PER_DECK}").alias("deck")).agg(
        sort_array(collect_list(sortable_batch)).alias("turns")
    )

    def make_fold(weight: Column, fold_idx: Column, item_ids: Column) -> Column:
        return struct(
            weight.alias("weight"), fold_idx.alias("pile"), item_ids.alias("held")
        )

    def add_item(fold: Column, item: Column) -> Column:
        weight = fold["weight"] + coalesce(item["weight"], lit(0))
        return make_fold(weight, fold["pile"], array_append(fold["held"], item["card"]))

    def assign_batch(acc: Column, batch: Column) -> Column:
        return zip_with(sort_array(acc), batch["cards"], add_item)

    zero_weight = lit(0).cast("bigint")
    empty_ids = array().cast("array<bigint>")
    initial_folds = array(
        *[make_fold(zero_weight, lit(i), empty_ids) for i in range(n_folds)]
    )
    folds = blocks.select(
        "deck", inline(aggregate("turns", initial_folds, assign_batch))
    )
    if n_blocks > 1:
        item_id = (col("deck") * n_folds + col("pile")).alias("card")
        folds = materialize(folds.select(item_id, "weight", "held"))
        assignments = _assign_balanced_folds(
            folds.select("card", "weight"), n_blocks * n_folds, n_folds, seed
        )
        folds = folds.join(assignments, "card")
    return folds.select(explode(array_compact("held")).alias("card"), "pile")


def with_temporal_split(
    laps: DataFrame, validation_periods: Sequence[int], period_col: str = "race_year"
) -> DataFrame:
    """Add ``split_side``: ``validation`` for the given periods and ``training`` for all others.

    Raises ``DataCheckError`` if either side would be empty.
    """
    require_columns(laps, [period_col])
    side = when(col(period_col).isin(*validation_periods), "validation").otherwise(
        "training"
    )
    split_df = laps.withColumn("split_side", side)
    present_sides = {
        row.split_side for row in split_df.select("split_side").distinct().collect()
    }
    if empty_sides := sorted({"training", "validation"} - present_sides):
        raise DataCheckError(
            f"holding out {period_col} {list(validation_periods)} leaves no {' or '.join(empty_sides)} laps"
        )
    return split_df
