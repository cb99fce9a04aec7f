"""Read one input batch from a folder of CSV files of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    raise_error,
    regexp_replace,
    sha2,
    when,
)

from stintwise.errors import MissingInputError
from stintwise.operators.checks import require_label_only_in_train
from stintwise.operators.frames import create_literal_df, with_nan_as_null
from stintwise.sources import files
from stintwise.sources.schemas import (
    CSV_FILES,
    LABEL,
    SUBMISSION_FIELDS,
    TRAIN_FIELDS,
    Field,
)

# Spark's size limit for a single binary value.
MAX_HASHED_BYTES = 2**31 - 16


def _read_csv(spark: SparkSession, path: str, fields: Sequence[Field]) -> DataFrame:
    """Read a CSV file, casting and renaming its known columns. A malformed row fails the job."""
    options = {
        "header": True,
        "escape": '"',
        "mode": "FAILFAST",
        "enforceSchema": False,
    }
    raw_df = spark.read.options(**options).csv(path)

    def cast_field(field: Field) -> Column:
        raw_value = col(f"`{field.csv_header}`")
        # Some exporters write integers as 1.0.
        normalized = (
            regexp_replace(raw_value, r"\.0*\z", "")
            if "int" in field.data_type
            else raw_value
        )
        value = normalized.try_cast(field.data_type)
        error_message = concat(
            lit(f"invalid {field.csv_header} in {path}: "), raw_value
        )
        raise_if_invalid = when(
            raw_value.isNotNull() & value.isNull(), raise_error(error_message)
        )
        return raise_if_invalid.otherwise(value).alias(field.name)

    present_fields = [field for field in fields if field.csv_header in raw_df.columns]
    return with_nan_as_null(raw_df.select(*map(cast_field, present_fields)))


def read_csv_folder(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the typed ``train``, ``test`` and ``submission`` tables of an input batch.

    Fails fast if a file is missing, or if the label is absent from train or present in test.
    """
    paths = {role: f"{folder}/{name}" for role, name in CSV_FILES.items()}
    if missing := [
        CSV_FILES[role] for role in paths if not files.exists(spark, paths[role])
    ]:
        raise MissingInputError(f"{folder} lacks {', '.join(missing)}")
    submission_fields = [
        field._replace(data_type="double") if field.name == LABEL else field
        for field in SUBMISSION_FIELDS
    ]
    tables = {
        role: _read_csv(
            spark, path, submission_fields if role == "submission" else TRAIN_FIELDS
        )
        for role, path in paths.items()
    }
    require_label_only_in_train(tables["train"], tables["test"], LABEL)
    return tables


def file_fingerprints(spark: SparkSession, path: str) -> DataFrame:
    """Return ``path``, ``n_bytes`` and ``sha256`` for a file or for each file in a folder.

    Files too large for a single binary value are hashed by streaming their contents.
    """
    files_df = (
        spark.read.format("binaryFile")
        .load(path)
        .withColumnRenamed("length", "n_bytes")
    )
    within_limit = col("n_bytes") <= MAX_HASHED_BYTES
    hashed_df = files_df.filter(within_limit).select(
        "path", "n_bytes", sha2("content", 256).alias("sha256")
    )
    oversized_files = files_df.filter(~within_limit).select("path").collect()
    streamed_hashes = [
        files.compute_fingerprint(spark, row.path)._asdict() for row in oversized_files
    ]
    return hashed_df.union(
        create_literal_df(
            spark, streamed_hashes, "path string, n_bytes bigint, sha256 string"
        )
    )
