"""Versioned storage for a study's result tables, models and streaming checkpoints.

Every write goes to a new numbered folder, which becomes visible only once its commit marker is
written. A failed job therefore leaves the previous version readable, a table can be rebuilt from
itself, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import logging
import re
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from stintwise.errors import MissingInputError, WriteConflictError
from stintwise.operators.frames import get_latest_per_key, union_all
from stintwise.sources import files, scratch

logger = logging.getLogger(__name__)

PUBLISH_MARKER = "_PUBLISHED"
VERSION_PATTERN = re.compile(r"v(\d{8})-[0-9a-f]+")
# Number of increments that triggers compaction.
MAX_INCREMENTS = 32

_publish_lock = threading.Lock()


class Version(NamedTuple):
    name: str
    path: str
    details: dict


@dataclass(frozen=True)
class VersionedFolder:
    """A folder holding the version history of one output."""

    spark: SparkSession
    path: str

    def exists(self) -> bool:
        return any(self.newest_first())

    def newest(self) -> Version:
        for version in self.newest_first():
            return version
        raise MissingInputError(f"nothing has been stored at {self.path}")

    def newest_first(self) -> Iterator[Version]:
        """Yield the committed versions, newest first."""
        for name in reversed(self._names()):
            path = f"{self.path}/{name}"
            if files.exists(self.spark, f"{path}/{PUBLISH_MARKER}"):
                metadata = json.loads(
                    files.read_text(self.spark, f"{path}/{PUBLISH_MARKER}")
                )
                yield Version(name, path, metadata)

    @contextmanager
    def new_version(
        self, unless: Callable[[], bool] = lambda: False, **metadata
    ) -> Iterator[str]:
        """Yield a path to write to, and commit it as the newest version if the block succeeds.

        ``unless`` is called just before the commit and returns whether there is a write conflict.
        """
        names = self._names()
        version_number = (
            int(VERSION_PATTERN.fullmatch(names[-1])[1]) + 1 if names else 1
        )
        path = f"{self.path}/v{version_number:08d}-{uuid.uuid4().hex[:8]}"
        yield path
        with _publish_lock:
            if unless():
                raise WriteConflictError(f"{self.path} was changed by another writer")
            files.write_text_atomic(
                self.spark, f"{path}/{PUBLISH_MARKER}", json.dumps(metadata)
            )

    def _names(self) -> list[str]:
        return list(
            filter(VERSION_PATTERN.fullmatch, files.list_names(self.spark, self.path))
        )


@dataclass(frozen=True)
class StoredTable(VersionedFolder):
    """A merge-on-read Parquet table: the latest full snapshot plus subsequent increments.

    With a ``key``, increments are applied as upserts on that key. The key is saved in the table
    metadata, so only writers need to specify it.
    """

    key: tuple[str, ...] = ()

    def replace(
        self,
        df: DataFrame,
        partition_by: Sequence[str] = (),
        check: Callable[[DataFrame], None] | None = None,
        **version_kwargs,
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows.

        ``check`` validates the written rows before the commit; if it raises, the table is left
        unchanged. ``version_kwargs`` are passed to :meth:`new_version`.
        """
        with self._writing(df, whole=True, **version_kwargs) as path:
            df.write.parquet(path, partitionBy=list(partition_by))
            written = self.spark.read.schema(df.schema).parquet(path)
            if check:
                check(written)
        return written

    def add(self, df: DataFrame) -> DataFrame:
        """Append ``df``, or upsert it if the table has a key, and return the written rows.

        Concurrent writers are supported: a write that a newer full snapshot would supersede is
        retried on top of it, and compaction is aborted if it has missed an increment.
        """

        def is_superseded() -> bool:
            newer_versions = takewhile(
                lambda version: version.path > path, self.newest_first()
            )
            return any(version.details["whole"] for version in newer_versions)

        try:
            with self._writing(df, whole=False, unless=is_superseded) as path:
                df.write.parquet(path)
                written = self.spark.read.schema(df.schema).parquet(path)
        except WriteConflictError:
            return self.add(written)
        if len(live_versions := self._live_versions()) > MAX_INCREMENTS:
            with suppress(WriteConflictError):
                self.replace(
                    self.read(), unless=lambda: self._live_versions() != live_versions
                )
        return written

    def _writing(self, df: DataFrame, **version_kwargs):
        return self.new_version(
            key=self.key, schema=df.schema.jsonValue(), **version_kwargs
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the table; later writes do not affect the returned DataFrame."""
        versions = self._live_versions()
        key = versions[-1].details["key"]
        schema = StructType.fromJson(versions[-1].details["schema"])
        base, *increments = [
            self.spark.read.schema(schema).parquet(version.path) for version in versions
        ]
        if not (key and increments):
            return union_all([base, *increments])
        changes = union_all(
            df.withColumn("_no", lit(i)) for i, df in enumerate(increments)
        )
        unchanged = base.join(changes.select(*key), key, "left_anti")
        latest_changes = get_latest_per_key(changes, key, ["_no"]).drop("_no")
        return unchanged.unionByName(latest_changes).select(*base.columns)

    def _live_versions(self) -> list[Version]:
        versions = []
        for version in self.newest_first():
            versions.append(version)
            if version.details["whole"]:
                break
        if not versions:
            raise MissingInputError(f"nothing has been stored at {self.path}")
        return versions[::-1]


@dataclass(frozen=True)
class Workspace:
    """The working directory shared by all jobs in a study."""

    spark: SparkSession
    path: str

    @classmethod
    def open(cls, spark: SparkSession, work_dir: str | None = None) -> Workspace:
        """Open the workspace at ``work_dir``, or a new one in the shared scratch folder."""
        if work_dir is None:
            work_dir = (
                f"{scratch.get_app_scratch_folder(spark)}/study-{uuid.uuid4().hex}"
            )
            logger.info("results are stored in %s", work_dir)
        return cls(spark, str(work_dir))

    def table(self, name: str, key: Sequence[str] = ()) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", tuple(key))

    def folder(self, name: str) -> VersionedFolder:
        return VersionedFolder(self.spark, f"{self.path}/{name}")

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as the table ``name`` and return the written rows."""
        return self.table(name).replace(df)

    def report_findings(self, name: str, df: DataFrame) -> DataFrame:
        """Publish rows that need review, and log a warning if there are any."""
        written = self.publish(name, df)
        if examples := written.take(5):
            logger.warning("findings in %s/%s, such as %s", self.path, name, examples)
        return written

    def export_csv(self, name: str, df: DataFrame) -> str:
        """Write ``df`` as CSV files with a header and return the output folder."""
        with self.folder(name).new_version() as path:
            df.write.csv(
                path,
                header=True,
                escape='"',
                ignoreLeadingWhiteSpace=False,
                ignoreTrailingWhiteSpace=False,
            )
        return path
