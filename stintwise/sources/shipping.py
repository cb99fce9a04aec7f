"""Distribute this package to the executors for Python code that runs inside tasks."""

from __future__ import annotations

import io
import threading
from pathlib import Path
from zipfile import ZipFile

from pyspark.sql import SparkSession

from stintwise.sources import files
from stintwise.sources.scratch import get_app_scratch_folder

PACKAGE = Path(__file__).resolve().parents[1]

_ship_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on every executor, including those added later."""
    with _ship_lock:
        zip_path = f"{get_app_scratch_folder(spark)}/{PACKAGE.name}.zip"
        # A package that is not a directory was submitted as an archive, which Spark distributes.
        if not PACKAGE.is_dir() or files.exists(spark, zip_path):
            return
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for source in sorted(PACKAGE.rglob("*.py")):
                archive.write(source, source.relative_to(PACKAGE.parent))
        files.write_bytes_atomic(spark, zip_path, buffer.getvalue())
        spark.sparkContext.addPyFile(zip_path)
