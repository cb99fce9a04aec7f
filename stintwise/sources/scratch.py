"""Scratch space for intermediate results, on shared storage so they survive executor loss."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark import SparkFiles, StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stintwise.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_cleanup: ContextVar[ExitStack | None] = ContextVar("cleanup", default=None)


def get_app_scratch_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out. It then gets a folder in Spark's
    own scratch space, ``spark.local.dir``, which is removed when the application ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None)
        if not checkpoint_dir and not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(
            checkpoint_dir or Path(SparkFiles.getRootDirectory(), "scratch").as_uri()
        )
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder scoped to the application or :func:`short_lived_scratch` block."""
    folder = files.TemporaryFolder(spark, get_app_scratch_folder(spark))
    if cleanup := _cleanup.get():
        cleanup.callback(folder.remove)
    return folder.path


class ScratchTable:
    """A temporary Parquet table that supports concurrent appends from multiple threads."""

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.path = create_scratch_folder(spark)

    def add(self, rows: DataFrame) -> DataFrame:
        """Append ``rows`` to the table and return the written rows."""
        part_path = f"{self.path}/{uuid.uuid4().hex}"
        rows.write.parquet(part_path)
        return self.spark.read.schema(rows.schema).parquet(part_path)

    def read(self) -> DataFrame:
        return self.spark.read.parquet(self.path, recursiveFileLookup=True)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read them back, so they are computed only once.

    Downstream steps get column pruning, and Spark plans their joins with accurate size statistics.
    """
    return ScratchTable(rows.sparkSession).add(rows)


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete all scratch folders created inside the block on exit."""
    with ExitStack() as cleanup:
        cleanup.callback(_cleanup.reset, _cleanup.set(cleanup))
        yield


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and the order within each partition."""
    get_app_scratch_folder(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[None]:
    """Cache ``rows`` for the duration of the block, unless the caller has already cached them.

    The cache is columnar and supports column pruning, whereas a checkpoint always reads full rows.
    """
    with ExitStack() as cleanup:
        if rows.storageLevel == StorageLevel.NONE:
            cleanup.callback(rows.cache().unpersist)
        yield
