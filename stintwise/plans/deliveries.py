"""Jobs that validate and ingest CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from stintwise.operators.deliveries import (
    find_schema_differences,
    delivery_manifest,
    parse_lap_lines,
    refused_deliveries,
)
from stintwise.operators.frames import union_all
from stintwise.sources.csv_folder import file_fingerprints, read_csv_folder
from stintwise.sources.schemas import CSV_FILES
from stintwise.sources.scratch import materialize
from stintwise.sources.tables import LAP_TABLES, read_table
from stintwise.sources.workspace import Workspace


def csv_delivery_manifest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Fingerprint each delivery's three files and report whether the delivery can be loaded."""
    manifest = delivery_manifest(read_table(spark, data_dir, "csv_files"))
    return Workspace.open(spark, work_dir).publish("delivery_manifest", manifest)


def ingest_csv_laps(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the laps of all valid deliveries into typed tables, and return the accepted lines.

    Each line is written once to ``ingested_lines``, partitioned by ``outcome`` and ``side``. The
    partitions hold the typed train and test tables and the rejected lines with their reasons.
    The job is idempotent: a rerun overwrites ``ingested_lines`` and ``refused_deliveries``.
    """
    workspace = Workspace.open(spark, work_dir)
    manifest = csv_delivery_manifest(spark, data_dir, workspace.path)
    workspace.report_findings("refused_deliveries", refused_deliveries(manifest))

    outcome = when(col("rejection").isNull(), "accepted").otherwise("rejected")
    parsed_df = parse_lap_lines(read_table(spark, data_dir, "csv_files"), manifest)
    ingested_df = workspace.table("ingested_lines").replace(
        parsed_df.withColumn("outcome", outcome), partition_by=["outcome", "side"]
    )
    accepted_df = ingested_df.filter(col("outcome") == "accepted")
    return accepted_df.select(*parsed_df.columns).drop("rejection", "line")


def csv_column_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """List column name and type mismatches between each delivery's train and test files."""
    return find_schema_differences(read_table(spark, data_dir, "csv_files"))


def csv_rejection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines that ingestion would reject, by side and reason, to report to the sender."""
    files = read_table(spark, data_dir, "csv_files")
    outcome_counts = (
        parse_lap_lines(files, materialize(delivery_manifest(files)))
        .groupBy("side", "rejection", "delivery_id")
        .count()
    )
    # Materialize first to prevent predicate pushdown, which would parse every line again.
    return (
        materialize(outcome_counts)
        .dropna()
        .groupBy("side", "rejection")
        .agg(
            F.sum("count").alias("n_lines"),
            count("*").alias("n_deliveries"),
            F.min("delivery_id").alias("first_delivery_id"),
        )
    )


def import_csv_folder(spark: SparkSession, data_dir: str, csv_dir: str) -> DataFrame:
    """Convert the three CSV files in ``csv_dir`` to a study's Parquet input tables in ``data_dir``.

    Fails if a table already exists. Returns each file's size, digest, and row and column counts.
    """
    table_names = {**LAP_TABLES, "submission": "submission_template"}
    reports = []
    for role, df in read_csv_folder(spark, csv_dir).items():
        df.write.parquet(
            f"{data_dir}/{table_names[role]}.parquet", mode="errorifexists"
        )
        n_rows = read_table(spark, data_dir, table_names[role]).count()
        reports.append(
            file_fingerprints(spark, f"{csv_dir}/{CSV_FILES[role]}").select(
                lit(table_names[role]).alias("table_name"),
                lit(n_rows).cast("bigint").alias("n_rows"),
                lit(len(df.columns)).alias("n_cols"),
                "*",
            )
        )
    return union_all(reports)
