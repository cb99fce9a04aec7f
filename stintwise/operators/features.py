"""Point-in-time history features for each lap.

Each row describes the state at the end of its lap. Features may use the current row and earlier
rows of the same sequence, never later ones. "Previous" means the previous recorded row, regardless
of any gap in lap numbers.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql.functions import asc_nulls_last, avg, coalesce, col, lag, lit, when

from stintwise.functions.numbers import clip_upper, is_true
from stintwise.operators.checks import require_columns
from stintwise.operators.frames import with_non_finite_as_null
from stintwise.operators.ordered import POSITION, GroupWindows, apply_group_windows
from stintwise.sources.schemas import SEQUENCE_COLUMNS

# In seconds. Suspended races produce lap times of half an hour. The cap is a constant rather than
# a quantile, so that a lap's features never depend on statistics of other laps.
LAP_TIME_CAP = 150.0
MAX_LOOKBACK_ROWS = 5

FEATURE_INPUTS = ("lap_time_s", "tyre_life", "pit_stop")
HISTORY_FEATURES = (
    "lap_time_capped",
    "pit_stops_so_far",
    "recomputed_stint",
    "laptime_delta_prev",
    "laptime_roll_mean_3",
    "laps_since_last_pit",
)
CANDIDATE_FEATURES = ("laptime_roll_mean_5", "pit_stops_rate_last3")

FeatureBuilder = Callable[[DataFrame, GroupWindows], DataFrame]


@dataclass(frozen=True)
class SequenceSpec:
    """Partition keys and sort order that define a lap sequence; ``row_id`` breaks ties."""

    keys: tuple[str, ...] = SEQUENCE_COLUMNS
    order: str = "lap_number"
    row_id: str = "id"

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(dict.fromkeys([self.row_id, *self.keys, self.order]))

    def select(self, laps: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Select the sequence columns and ``columns``, raising an error that lists any missing."""
        required_cols = list(dict.fromkeys([*self.columns, *columns]))
        require_columns(laps, required_cols)
        return laps.select(*required_cols)

    def apply(self, laps: DataFrame, compute: FeatureBuilder) -> DataFrame:
        """Run ``compute`` on the deduplicated laps, with NaN and infinities replaced by null."""
        order = [asc_nulls_last(self.order)]
        return apply_group_windows(
            with_non_finite_as_null(laps), self.keys, order, self.row_id, compute
        )


DRIVER_RACE_SEQUENCE = SequenceSpec()


def _lookback_features(window: WindowSpec) -> dict[str, Column]:
    lap_time = col("lap_time_capped")
    return {
        "laptime_delta_prev": lap_time - lag(lap_time).over(window),
        "laptime_roll_mean_3": avg(lap_time).over(window.rowsBetween(-3, -1)),
        "laptime_roll_mean_5": avg(lap_time).over(window.rowsBetween(-5, -1)),
        "pit_stops_rate_last3": avg("pit_stop").over(window.rowsBetween(-3, -1)),
        "_fresh_tyres": is_true(col("tyre_life") < lag("tyre_life").over(window)),
        "_follows_stop": lag("pit_stop").over(window) == 1,
    }


def compute_features(laps: DataFrame, windows: GroupWindows) -> DataFrame:
    """Compute all features. Spark prunes the columns that the caller does not select."""
    capped_df = laps.withColumn(
        "lap_time_capped", clip_upper("lap_time_s", LAP_TIME_CAP)
    )
    lookback_df = windows.nearby(capped_df, MAX_LOOKBACK_ROWS, _lookback_features)
    counters = {
        "_stops": coalesce("pit_stop", lit(0)),
        "_tyre_changes": col("_fresh_tyres").cast("int"),
    }
    out_lap = when(col("_follows_stop"), col(POSITION))
    features = windows.running(
        lookback_df, counters, maxima={"_out_lap": out_lap}
    ).withColumns(
        {
            "pit_stops_so_far": when(col("pit_stop").isNotNull(), col("_stops")),
            "recomputed_stint": col("_tyre_changes") + 1,
            "laps_since_last_pit": col(POSITION) - coalesce("_out_lap", lit(1)),
        }
    )
    return features.select(
        *dict.fromkeys([*laps.columns, *HISTORY_FEATURES, *CANDIDATE_FEATURES])
    )


def with_lap_features(
    laps: DataFrame, sequence: SequenceSpec = DRIVER_RACE_SEQUENCE
) -> DataFrame:
    """Deduplicate laps and add the ``HISTORY_FEATURES`` and ``CANDIDATE_FEATURES`` columns.

    * ``lap_time_capped``: lap time clipped to ``LAP_TIME_CAP``.
    * ``pit_stops_so_far``: pit stops up to and including this lap; null if ``pit_stop`` is null.
    * ``recomputed_stint``: 1 plus the number of times tyre life has decreased so far.
    * ``laptime_delta_prev``: capped lap time minus that of the previous row.
    * ``laptime_roll_mean_3``, ``laptime_roll_mean_5``: mean capped lap time of the previous rows.
    * ``laps_since_last_pit``: rows between this one and the previous pit stop, or the start.
    * ``pit_stops_rate_last3``: pit stop rate over the previous three rows.
    """
    require_columns(laps, [*sequence.columns, *FEATURE_INPUTS])
    return sequence.apply(laps, compute_features)


def with_lag_columns(
    laps: DataFrame,
    columns: Sequence[str],
    sequence: SequenceSpec = DRIVER_RACE_SEQUENCE,
) -> DataFrame:
    """Return deduplicated laps with ``columns`` and their one-row lags as ``previous_<column>``."""

    def lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {f"previous_{name}": lag(name).over(window) for name in columns}

    return sequence.apply(
        sequence.select(laps, columns),
        lambda df, windows: windows.nearby(df, 1, lag_columns),
    )
