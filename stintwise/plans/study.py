"""Shared state for the modelling jobs: frozen holdout, model input, run log and saved model."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stintwise.errors import MissingInputError
from stintwise.functions.keys import SEED
from stintwise.models.families import TUNED_BOOSTED, PipelineSpec, get_tree_stats
from stintwise.models.store import SavedModel, load_model, save_model
from stintwise.models.training import TrainingSet, partition_for_training
from stintwise.models.validation import CrossValidation, Run, cross_validate
from stintwise.operators.checks import require_disjoint_groups
from stintwise.operators.feature_sets import FULL_FEATURES
from stintwise.operators.features import (
    CANDIDATE_FEATURES,
    DRIVER_RACE_SEQUENCE,
    FEATURE_INPUTS,
    HISTORY_FEATURES,
    with_lap_features,
)
from stintwise.operators.splits import N_FOLDS, with_group_folds, with_temporal_split
from stintwise.session import holdout_year
from stintwise.sources.run_log import RunEntry, RunLog
from stintwise.sources.schemas import EVENT_COLUMNS, LABEL
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import read_table
from stintwise.sources.workspace import StoredTable, Workspace

PROJECT = "stintwise"
EVENT_VALIDATION = f"event_folds_{N_FOLDS}"


def run_tags(
    stage: str,
    model_family: str,
    feature_set: str = "full",
    validation: str = EVENT_VALIDATION,
) -> dict[str, object]:
    return {
        "project": PROJECT,
        "stage": stage,
        "model_family": model_family,
        "feature_set": feature_set,
        "validation": validation,
        "seed": SEED,
    }


def _prepare_model_input(
    laps: DataFrame, extra_columns: Sequence[str] = ()
) -> DataFrame:
    """Compute features, then drop laps without a valid label, since they still provide history."""
    columns = dict.fromkeys(
        ["id", *EVENT_COLUMNS, *FULL_FEATURES, *extra_columns, LABEL]
    )
    source_columns = [
        name for name in columns if name not in HISTORY_FEATURES + CANDIDATE_FEATURES
    ]
    features = with_lap_features(
        DRIVER_RACE_SEQUENCE.select(laps, [*FEATURE_INPUTS, *source_columns])
    )
    return features.filter(col(LABEL).isin(0, 1)).select(*columns)


@dataclass(frozen=True)
class Study:
    """The input tables in ``data_dir`` and the workspace of artifacts derived from them."""

    spark: SparkSession
    data_dir: str
    workspace: Workspace

    @classmethod
    def open(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> Study:
        return cls(spark, data_dir, Workspace.open(spark, work_dir))

    @classmethod
    def with_holdout(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> Study:
        """Open the study in ``work_dir`` if given; otherwise create one and freeze its holdout."""
        study = cls.open(spark, data_dir, work_dir)
        if work_dir is None:
            study.freeze_holdout()
        return study

    @classmethod
    def with_model(
        cls, spark: SparkSession, data_dir: str, work_dir: str | None = None
    ) -> Study:
        """Open the study in ``work_dir`` if given; otherwise create one and save a final model."""
        study = cls.with_holdout(spark, data_dir, work_dir)
        if work_dir is None:
            study.save_final_model()
        return study

    def input(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @property
    def run_log(self) -> RunLog:
        return RunLog(self.workspace.table("run_log"))

    def freeze_holdout(self) -> None:
        """Write the lap ids of the holdout season. No-op if the holdout is already frozen."""
        holdout_table = self.workspace.table("holdout_ids")
        if not holdout_table.exists():
            year = holdout_year(self.spark)
            split = with_temporal_split(self.input("laps_train"), [year])
            require_disjoint_groups(split, EVENT_COLUMNS, "split_side")
            ids = split.filter(col("race_year") == year).select("id").distinct()
            holdout_table.replace(ids, year=year)

    def _frozen(self) -> StoredTable:
        holdout_table = self.workspace.table("holdout_ids")
        if not holdout_table.exists():
            raise MissingInputError(
                f"no holdout is frozen in {self.workspace.path}; run freeze_final_holdout first"
            )
        return holdout_table

    def holdout_ids(self) -> DataFrame:
        return self._frozen().read()

    def holdout_year(self) -> int:
        """Return the frozen holdout season, which takes precedence over the session config."""
        return self._frozen().newest().details.get("year", holdout_year(self.spark))

    def development_laps(self, *extra_columns: str) -> DataFrame:
        """Return the development set: id, event, full features, ``extra_columns`` and label.

        Excludes both the frozen holdout ids and any late-arriving laps of the holdout season.
        """
        holdout_ids = self.holdout_ids()
        laps = self.input("laps_train").filter(col("race_year") != self.holdout_year())
        # Holdout ids rarely appear outside their season. Semi-joining on the id alone first avoids
        # shuffling the wide rows against the entire holdout.
        overlapping_ids = materialize(
            laps.select("id").join(holdout_ids, "id", "left_semi")
        )
        return _prepare_model_input(laps, extra_columns).join(
            overlapping_ids, "id", "left_anti"
        )

    def holdout_laps(self) -> DataFrame:
        """Return the holdout laps with a valid label, in the schema of :meth:`development_laps`."""
        holdout_ids = self.holdout_ids()
        laps = self.input("laps_train").filter(col("race_year") == self.holdout_year())
        return _prepare_model_input(laps).join(holdout_ids, "id", "left_semi")

    def folded_laps(self, *extra_columns: str) -> DataFrame:
        """Return :meth:`development_laps` with the event folds shared by all experiments."""
        return partition_for_training(
            with_group_folds(materialize(self.development_laps(*extra_columns)))
        )

    def experiment(
        self, stage: str, runs: Sequence[Run], laps: DataFrame | None = None
    ) -> CrossValidation:
        """Cross-validate runs on the event folds and record them in the run log."""
        if laps is None:
            laps = self.folded_laps(*(name for run in runs for name in run.added))
        result = cross_validate(laps, runs)
        self.log_runs(stage, runs, result.summary())
        return result

    def log_runs(
        self,
        stage: str,
        runs: Sequence[Run],
        summary: DataFrame,
        tags: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Log runs with their cross-validation summary metrics and return the logged rows."""
        metrics_by_run = {row.run_name: row.asDict() for row in summary.collect()}

        def build_entry(run: Run) -> RunEntry:
            metrics = {
                f"cv_{name}" if "auc" in name else name: value
                for name, value in metrics_by_run.get(run.name, {}).items()
                if name != "run_name"
            }
            return RunEntry(
                run.name,
                {**run_tags(stage, run.model.family, run.feature_set), **(tags or {})},
                {**run.model.settings(), "features": ",".join(run.features)},
                metrics,
            )

        return self.run_log.log([build_entry(run) for run in runs])

    def training_laps(self) -> DataFrame:
        """Return all development laps, partitioned for training."""
        return partition_for_training(
            materialize(self.development_laps().drop(*EVENT_COLUMNS))
        )

    def save_final_model(self, spec: PipelineSpec = TUNED_BOOSTED) -> DataFrame:
        """Fit on all development laps and save; return their scores before and after reloading."""
        laps = self.training_laps()
        fitted_model = spec.fit(TrainingSet(laps), FULL_FEATURES)
        settings = {**spec.settings(), **get_tree_stats(fitted_model)}
        folder = self.workspace.folder("final_model")
        return save_model(folder, fitted_model, spec.family, settings, laps)

    def final_model(self) -> SavedModel:
        folder = self.workspace.folder("final_model")
        if not folder.exists():
            raise MissingInputError(
                f"no model is saved in {self.workspace.path}; run save_final_model first"
            )
        return load_model(folder)
