"""A bucketed lap table whose upserts rewrite only the affected buckets.

Laps are hash-bucketed by event, so a sequence or time window never spans buckets. A correction can
move a lap to another event, so a secondary index, bucketed by id, records every bucket each lap has
been in. Each version has a manifest of the folders that make up each bucket, and reuses unchanged
folders from the previous version.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from stintwise.session import table_buckets
from stintwise.sources import files
from stintwise.sources.schemas import EVENT_COLUMNS
from stintwise.sources.workspace import MAX_INCREMENTS, VersionedFolder, Workspace

INDEX_SCHEMA = "id bigint, home int"

# Maps each bucket to the versions that contain its data files.
Layout = dict[str, list[str]]


def _hash_bucket(n_buckets: int, *columns: str) -> Column:
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def _collect_distinct_buckets(df: DataFrame, *bucket_cols: Column) -> list[set[str]]:
    row = df.agg(
        *(collect_set(bucket_col.cast("string")) for bucket_col in bucket_cols)
    ).first()
    return [set(bucket_ids) for bucket_ids in row]


@dataclass(frozen=True)
class LapTable(VersionedFolder):
    """A versioned table with a unique ``id``, bucketed by the event columns."""

    @classmethod
    def open(cls, workspace: Workspace, name: str) -> LapTable:
        return cls(workspace.spark, f"{workspace.path}/{name}")

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later updates do not affect the returned DataFrame."""
        manifest = self.newest().details
        return self._laps(manifest, manifest["laps"])

    def update(
        self,
        incoming: DataFrame,
        compute_changes: Callable[[DataFrame | None], DataFrame] | None = None,
    ) -> DataFrame:
        """Upsert laps by id and return the written rows. Fails on a concurrent update.

        ``compute_changes`` receives the existing laps in the buckets that ``incoming`` laps move
        into or out of, or ``None`` for a new table. It returns the rows to upsert instead of
        ``incoming``. Each row must belong to the event of that lap's incoming or existing record.
        """
        base_version = next(self.newest_first(), None)
        manifest = base_version.details if base_version else {"laps": {}, "index": {}}
        n_buckets = manifest.get("n_buckets") or table_buckets(self.spark)
        event_bucket = _hash_bucket(n_buckets, *EVENT_COLUMNS)
        id_bucket = _hash_bucket(n_buckets, "id")
        index_entries, existing, affected_buckets, compacted_buckets = (
            incoming.select("id", event_bucket.alias("home")),
            None,
            (),
            (),
        )
        if base_version:
            target_buckets, index_buckets = _collect_distinct_buckets(
                incoming, event_bucket, id_bucket
            )
            existing_entries = self._index(manifest, index_buckets).join(
                incoming, "id", "left_semi"
            )
            affected_buckets = target_buckets.union(
                *_collect_distinct_buckets(existing_entries, col("home"))
            )
            existing = self._laps(manifest, affected_buckets)
            compacted_buckets = [
                bucket
                for bucket in index_buckets
                if len(manifest["index"].get(bucket, ())) >= MAX_INCREMENTS
            ]
            index_entries = index_entries.subtract(existing_entries).union(
                self._index(manifest, compacted_buckets)
            )
        changes = compute_changes(existing) if compute_changes else incoming

        lap_layout = {
            bucket: versions
            for bucket, versions in manifest["laps"].items()
            if bucket not in affected_buckets
        }
        index_layout = {
            bucket: versions
            for bucket, versions in manifest["index"].items()
            if bucket not in compacted_buckets
        }
        with self.new_version(
            unless=lambda: next(self.newest_first(), None) != base_version,
            n_buckets=n_buckets,
            schema=changes.schema.jsonValue(),
            laps=lap_layout,
            index=index_layout,
        ) as path:
            merged = changes
            if base_version:
                changes.write.parquet(f"{path}/changes")
                changes = self.spark.read.schema(changes.schema).parquet(
                    f"{path}/changes"
                )
                merged = changes.unionByName(existing.join(changes, "id", "left_anti"))
            self._write(merged, event_bucket, path, "laps", lap_layout)
            self._write(index_entries, id_bucket, path, "index", index_layout)
        return changes if base_version else self.read()

    def superseded(self) -> list[str]:
        """List folders the latest version no longer references, for a retention job to delete."""
        latest, *older_versions = self.newest_first()
        unreferenced = []
        for version in older_versions:
            for dataset in ("laps", "index"):
                for bucket in self._written(version.path, dataset):
                    if version.name not in latest.details[dataset].get(bucket, ()):
                        unreferenced.append(f"{version.path}/{dataset}/bucket={bucket}")
            if files.exists(self.spark, changes_path := f"{version.path}/changes"):
                unreferenced.append(changes_path)
        return unreferenced

    def _laps(self, manifest: dict, buckets: Iterable[str]) -> DataFrame:
        return self._scan(
            manifest, "laps", buckets, StructType.fromJson(manifest["schema"])
        )

    def _index(self, manifest: dict, buckets: Iterable[str]) -> DataFrame:
        return self._scan(manifest, "index", buckets, INDEX_SCHEMA)

    def _scan(
        self, manifest: dict, dataset: str, buckets: Iterable[str], schema
    ) -> DataFrame:
        folders = [
            f"{self.path}/{version}/{dataset}/bucket={bucket}"
            for bucket in sorted(buckets)
            for version in manifest[dataset].get(bucket, ())
        ]
        return self.spark.read.schema(schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _write(
        self, df: DataFrame, bucket_col: Column, path: str, dataset: str, layout: Layout
    ) -> None:
        # Rebalance to avoid small files and to split a skewed event's bucket across several tasks.
        bucketed = df.withColumn("bucket", bucket_col).hint("rebalance", "bucket")
        bucketed.write.parquet(f"{path}/{dataset}", partitionBy="bucket")
        for bucket in self._written(path, dataset):
            layout[bucket] = [*layout.get(bucket, ()), path.rpartition("/")[2]]

    def _written(self, path: str, dataset: str) -> list[str]:
        names = files.list_names(self.spark, f"{path}/{dataset}")
        return [
            name.removeprefix("bucket=") for name in names if name.startswith("bucket=")
        ]
