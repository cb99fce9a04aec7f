"""Training set statistics used by preprocessing: vocabularies, medians and moments.

Cross-validation training sets are subsets of the same laps, so each column is aggregated once for
all subsets, on first access. Each subset's statistics are still computed from its own laps only.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    col,
    count,
    count_if,
    lit,
    struct,
    try_divide,
    var_pop,
    when,
)

from stintwise.operators.distributions import unpivot_values, subset_medians
from stintwise.operators.frames import collect_bounded_summary


def _moments(in_subset: Column) -> Column:
    value = when(in_subset, col("value"))
    return struct(
        try_divide(count(value), count_if(in_subset)).alias("share"),
        avg(value).alias("mean"),
        var_pop(value).alias("variance"),
        (F.min(value) < F.max(value)).alias("varies"),
    )


class _AggregateCache:
    """Thread-safe, per-column cache of aggregates for named subsets of laps."""

    def __init__(self, laps: DataFrame, subsets: dict[str, Column]):
        self.laps, self.subsets = laps, subsets
        self._categories: dict[str, list[Row]] = {}
        self._numbers: dict[str, Row | None] = {}
        self._category_lock = threading.Lock()
        self._number_lock = threading.Lock()
        self._sizes: Row | None = None
        self._size_lock = threading.Lock()

    def sizes(self) -> Row:
        """Return the number of laps in each subset."""
        with self._size_lock:
            if self._sizes is None:
                counts = [
                    count_if(cond).alias(name) for name, cond in self.subsets.items()
                ]
                self._sizes = self.laps.agg(*counts).first()
            return self._sizes

    def categories(self, column: str) -> list[Row]:
        """Return each distinct non-null ``value`` of a column with a presence flag per subset."""
        with self._category_lock:
            if column not in self._categories:
                flags = [
                    bool_or(cond).alias(name) for name, cond in self.subsets.items()
                ]
                grouped = self.laps.dropna(subset=column).groupBy(
                    col(column).alias("value")
                )
                self._categories[column] = collect_bounded_summary(
                    grouped.agg(*flags), column
                )
            return self._categories[column]

    def numbers(self, columns: Sequence[str]) -> list[Row]:
        """Return one row of per-subset statistics per ``feature``; empty if there are no laps."""
        with self._number_lock:
            if uncached := [name for name in columns if name not in self._numbers]:
                summaries = {
                    row.feature: row for row in self._summarize(uncached).collect()
                }
                self._numbers.update({name: summaries.get(name) for name in uncached})
            return [row for name in columns if (row := self._numbers[name])]

    def _summarize(self, columns: Sequence[str]) -> DataFrame:
        flag_cols = {name: col(f"in_{name}") for name in self.subsets}
        flag_exprs = {f"in_{name}": cond for name, cond in self.subsets.items()}
        values_df = unpivot_values(
            self.laps.withColumns(flag_exprs), columns, list(flag_exprs)
        )
        moments_df = values_df.groupBy("feature").agg(
            *[_moments(flag).alias(f"of_{name}") for name, flag in flag_cols.items()]
        )
        joined_df = subset_medians(values_df, ["feature"], "value", flag_cols).join(
            moments_df, "feature"
        )
        stats_cols = [
            col(f"of_{name}").withField("median", col(name)) for name in flag_cols
        ]
        return joined_df.select("feature", *stats_cols).toDF("feature", *flag_cols)


@dataclass(frozen=True)
class LapStatistics:
    """Lazily computed statistics for one set of training laps."""

    aggregates: _AggregateCache
    subset: str

    @classmethod
    def of(cls, laps: DataFrame) -> LapStatistics:
        return cls.of_subsets(laps, [lit(True)])[0]

    @classmethod
    def of_subsets(
        cls, laps: DataFrame, conditions: Sequence[Column]
    ) -> list[LapStatistics]:
        """Return statistics for the laps matching each condition, computed in shared scans."""
        subsets = {f"subset_{i}": condition for i, condition in enumerate(conditions)}
        aggregates = _AggregateCache(laps, subsets)
        return [cls(aggregates, name) for name in subsets]

    def n_laps(self) -> int:
        return self.aggregates.sizes()[self.subset]

    def vocabulary(self, column: str) -> list:
        """Return the sorted distinct non-null values of a categorical column."""
        return sorted(
            row.value for row in self.aggregates.categories(column) if row[self.subset]
        )

    def numbers(self, columns: Sequence[str]) -> dict[str, Row]:
        """Return statistics for each numeric column that has at least one non-null value.

        Each row holds the non-null fraction (``share``), the exact ``median``, the ``mean``, the
        population ``variance``, and whether the column is non-constant (``varies``).
        """
        column_stats = {
            row.feature: row[self.subset] for row in self.aggregates.numbers(columns)
        }
        return {
            name: stats
            for name, stats in column_stats.items()
            if stats.median is not None
        }
