"""The run log: an append-only table of experiment runs with their tags, parameters and metrics."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    current_timestamp,
    map_entries,
    struct,
    transform,
    when,
)

from stintwise.errors import DataCheckError, MissingInputError
from stintwise.functions.entries import entries_to_map
from stintwise.operators.frames import create_literal_df
from stintwise.sources import files
from stintwise.sources.workspace import StoredTable

# Tags required to trace and compare runs.
REQUIRED_TAGS = (
    "project",
    "stage",
    "model_family",
    "feature_set",
    "validation",
    "seed",
)

RUN_COLUMNS = ("run_id", "study_id", "run_name", "started_at", "metric_abs_tolerance")
LOG_SCHEMA = (
    "run_id string, study_id bigint, run_name string, started_at timestamp, "
    "tags map<string, string>, params map<string, string>, metrics map<string, double>, "
    "metric_abs_tolerance double, "
    "artifacts map<string, struct<path: string, n_bytes: bigint, sha256: string>>"
)

# Absolute tolerance for rerun metrics. Training is deterministic, but summation order may vary.
RERUN_TOLERANCE = 1e-4
# The ``study_id`` assigned to this study's runs when they are listed alongside imported runs.
LOCAL_STUDY_ID = -1


@dataclass(frozen=True)
class RunEntry:
    name: str
    tags: Mapping[str, object]
    params: Mapping[str, object] = field(default_factory=dict)
    metrics: Mapping[str, float | None] = field(default_factory=dict)
    artifacts: Mapping[str, files.Artifact] = field(default_factory=dict)
    tolerance: float = RERUN_TOLERANCE


@dataclass(frozen=True)
class RunLog:
    table: StoredTable

    def read(self) -> DataFrame:
        return self.table.read()

    def log(self, entries: Sequence[RunEntry]) -> DataFrame:
        """Append runs with new ids and return the written rows.

        Fails without writing anything if any run is missing a required tag.
        """
        records = []
        for entry in entries:
            if missing_tags := set(REQUIRED_TAGS).difference(entry.tags):
                raise DataCheckError(
                    f"run {entry.name} lacks the tags {', '.join(sorted(missing_tags))}"
                )
            records.append(
                {
                    "run_id": uuid.uuid4().hex,
                    "run_name": entry.name,
                    "tags": {key: str(value) for key, value in entry.tags.items()},
                    "params": {key: str(value) for key, value in entry.params.items()},
                    "metrics": dict(entry.metrics),
                    "metric_abs_tolerance": entry.tolerance,
                    "artifacts": {
                        name: artifact._asdict()
                        for name, artifact in entry.artifacts.items()
                    },
                }
            )
        runs = create_literal_df(self.table.spark, records, LOG_SCHEMA)
        return self.table.add(runs.withColumn("started_at", current_timestamp()))

    def take_over(self, records: DataFrame) -> None:
        """Import external run records with their original ids, skipping ids already in the log."""
        records = records.withColumn("run_id", col("run_id").cast("string"))
        records = records.dropDuplicates(["run_id"])
        if self.table.exists():
            records = records.join(self.read().select("run_id"), "run_id", "left_anti")
        map_cols = [
            entries_to_map(col(f"run_{kind}")).alias(kind)
            for kind in ("tags", "params", "metrics")
        ]
        runs = records.select(*RUN_COLUMNS, *map_cols)
        empty_log = create_literal_df(self.table.spark, [], LOG_SCHEMA)
        self.table.add(empty_log.unionByName(runs, allowMissingColumns=True))

    def own_runs(self) -> DataFrame:
        """Return the runs logged by this study."""
        return self.read().filter(col("study_id").isNull())

    def as_records(self) -> DataFrame:
        """Return the log in the external run record schema, which the audits read."""

        def to_entry_array(kind: str) -> Column:
            return transform(
                map_entries(kind),
                lambda entry: struct(entry.key.alias("k"), entry.value.alias("v")),
            ).alias(f"run_{kind}")

        # Experiments reuse names such as "boosted", so qualify them to avoid false rerun matches.
        tags = col("tags")
        is_local = col("study_id").isNull()
        qualified_name = concat_ws("/", tags["stage"], tags["feature_set"], "run_name")
        name = when(is_local, qualified_name).otherwise(col("run_name"))
        runs = (
            self.read()
            .withColumn("run_name", name)
            .fillna({"study_id": LOCAL_STUDY_ID})
        )
        return runs.select(
            *RUN_COLUMNS, *map(to_entry_array, ("tags", "params", "metrics"))
        )

    def intact_artifact(self, run_id: str, name: str) -> files.Artifact:
        """Return a run's artifact. Fails if it is missing or does not match its fingerprint."""
        spark = self.table.spark
        run = self.read().filter(col("run_id") == run_id).select("artifacts").first()
        if run is None or name not in (run.artifacts or {}):
            raise MissingInputError(f"run {run_id} links no {name}")
        artifact = files.Artifact(*run.artifacts[name])
        if not files.exists(spark, artifact.path):
            raise MissingInputError(
                f"the {name} of run {run_id} is missing at {artifact.path}"
            )
        if files.compute_fingerprint(spark, artifact.path) != artifact:
            raise DataCheckError(
                f"the {name} at {artifact.path} no longer matches its fingerprint"
            )
        return artifact
