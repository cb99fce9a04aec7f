"""Validate and parse delivered CSV files.

The input has one row per received file: ``file_id``, ``delivery_id``, ``file_name`` and
``file_text``. Per-file statistics are computed in the task that reads the file, to avoid shuffling
file contents just to count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    bool_and,
    coalesce,
    col,
    exists,
    explode,
    get,
    isnull,
    lit,
    octet_length,
    posexplode,
    sha2,
    size,
    struct,
    when,
)

from stintwise.functions.csv_text import (
    FIELD_KINDS,
    infer_field_kind,
    split_fields,
    split_lines,
    cast_field,
)
from stintwise.session import max_window_rows, shuffle_partitions
from stintwise.sources.schemas import CSV_FILES, LABEL_HEADER, TRAIN_FIELDS

LAP_SPLITS = ("train", "test")
TYPICAL_LINE_BYTES = 100


def _with_lines(files: DataFrame) -> DataFrame:
    """Add each file's ``header`` fields and the ``data_lines`` after it."""
    lines = col("lines")
    header = coalesce(split_fields(get(lines, 0)), array().cast("array<string>"))
    return (
        files.withColumn("lines", split_lines(col("file_text")))
        .withColumns({"header": header, "data_lines": F.slice(lines, 2, size(lines))})
        .drop("lines")
    )


def _explode_data_lines(
    files: DataFrame, *keep_cols: Column | str, spread: bool = False
) -> DataFrame:
    """Return one row per data line with its ``row_no``, ``fields`` and the header's ``n_cols``.

    With ``spread``, lines are repartitioned across all tasks before being split into fields.
    """
    per_file_df = files.select(*keep_cols, size("header").alias("n_cols"), "data_lines")
    lines = per_file_df.select("*", posexplode("data_lines").alias("row_no", "line"))
    if spread:
        lines = lines.repartition(
            shuffle_partitions(files.sparkSession), "row_no", "line"
        )
    return lines.drop("data_lines").withColumns(
        {
            "row_no": col("row_no").cast("bigint") + 1,
            "fields": split_fields(col("line")),
        }
    )


def _split_from_file_name() -> Column:
    return (
        when(col("file_name") == CSV_FILES["train"], "train")
        .otherwise("test")
        .alias("side")
    )


def delivery_manifest(files: DataFrame) -> DataFrame:
    """Return the size, checksum and shape of each delivery's three files, with its status.

    A resent file replaces the earlier one; files with unexpected names are ignored.
    """
    file_stats = _with_lines(files).select(
        "delivery_id",
        "file_name",
        struct(
            "file_id",
            octet_length("file_text").cast("bigint").alias("n_bytes"),
            sha2("file_text", 256).alias("sha256"),
            size("header").alias("n_cols"),
            size("data_lines").cast("bigint").alias("n_rows"),
            array_contains("header", LABEL_HEADER).alias("has_label"),
        ).alias("file"),
    )
    deliveries = file_stats.groupBy("delivery_id").agg(
        *[
            F.max(when(col("file_name") == name, col("file"))).alias(role)
            for role, name in CSV_FILES.items()
        ]
    )
    status = (
        when(exists(array(*CSV_FILES), isnull), "missing_file")
        .when(~col("train.has_label"), "label_missing")
        .when(col("test.has_label"), "label_leaked")
        .otherwise("ok")
    )
    return (
        deliveries.withColumn("delivery_status", status)
        .unpivot(
            ["delivery_id", "delivery_status"],
            [col(role).alias(name) for role, name in CSV_FILES.items()],
            "file_name",
            "file",
        )
        .select("delivery_id", "file_name", "file.*", "delivery_status")
        .drop("has_label")
    )


def refused_deliveries(manifest: DataFrame) -> DataFrame:
    """Return one row per file that caused its delivery to be rejected."""
    status = col("delivery_status")
    file_name = col("file_name")
    caused_rejection = (
        col("file_id").isNull()
        | ((status == "label_missing") & (file_name == CSV_FILES["train"]))
        | ((status == "label_leaked") & (file_name == CSV_FILES["test"]))
    )
    return manifest.filter(caused_rejection).select(
        "delivery_id", "delivery_status", "file_name"
    )


def parse_lap_lines(files: DataFrame, manifest: DataFrame) -> DataFrame:
    """Parse the train and test files of valid deliveries into typed lap columns, one row per line.

    ``rejection`` holds the reason a line cannot be loaded and is null for valid lines; ``line``
    holds the raw text of rejected lines only.
    """
    is_lap_file = col("file_name").isin(*[CSV_FILES[split] for split in LAP_SPLITS])
    valid_files = manifest.filter(is_lap_file & (col("delivery_status") == "ok"))
    large_files = valid_files.filter(
        col("n_rows") > max_window_rows(files.sparkSession)
    )
    field_indices = array(
        *[
            (array_position("header", field.csv_header) - 1).cast("int")
            for field in TRAIN_FIELDS
        ]
    )
    lines = _explode_data_lines(
        _with_lines(
            files.filter(is_lap_file).join(valid_files, "file_id", "left_semi")
        ),
        "delivery_id",
        _split_from_file_name(),
        field_indices.alias("places"),
        spread=not large_files.isEmpty(),
    )

    raw_values = {
        field: get("fields", col("places")[i]) for i, field in enumerate(TRAIN_FIELDS)
    }
    typed_df = lines.withColumns(
        {
            field.name: cast_field(raw_value, field.data_type)
            for field, raw_value in raw_values.items()
        }
    )
    rejection_reason = coalesce(
        when(size("fields") != col("n_cols"), "wrong number of fields"),
        *[
            when((raw_value != "") & col(field.name).isNull(), f"invalid {field.name}")
            for field, raw_value in raw_values.items()
            if field.data_type != "string"
        ],
        when(col("id").isNull(), "missing id"),
    )
    return typed_df.withColumn("rejection", rejection_reason).select(
        "delivery_id",
        "side",
        "row_no",
        *[field.name for field in TRAIN_FIELDS],
        "rejection",
        when(col("rejection").isNotNull(), col("line")).alias("line"),
    )


def _infer_column_kinds(files: DataFrame, spread: bool) -> DataFrame:
    """Infer the widest field type (``kind``) for each distinct column name in each file."""
    files = _with_lines(files)
    column_kinds = (
        _explode_data_lines(files, "file_id", spread=spread)
        .filter(size("fields") == col("n_cols"))
        .select("file_id", posexplode("fields").alias("place", "field"))
        .groupBy("file_id", "place")
        .agg(F.max(infer_field_kind(col("field"))).alias("kind"))
    )
    column_names = files.select(
        "file_id",
        "delivery_id",
        _split_from_file_name(),
        "header",
        posexplode("header").alias("place", "column_name"),
    ).filter(array_position("header", col("column_name")) == col("place") + 1)
    kind_name = get(lit(list(FIELD_KINDS)), coalesce("kind", lit(0)))
    return (
        column_names.drop("header")
        .join(column_kinds, ["file_id", "place"], "left")
        .withColumn("kind", kind_name)
    )


def find_schema_differences(files: DataFrame) -> DataFrame:
    """Compare the schemas of each delivery's train and test files, ignoring the train label.

    Reports columns present in only one file or, if there are none, columns whose types differ.
    """
    latest_file_id_aggs = [
        F.max(when(col("file_name") == CSV_FILES[split], col("file_id"))).alias(split)
        for split in LAP_SPLITS
    ]
    complete_deliveries = (
        files.groupBy("delivery_id").agg(*latest_file_id_aggs).dropna()
    )
    latest_file_ids = complete_deliveries.select(
        explode(array(*LAP_SPLITS)).alias("file_id")
    )

    is_large_file = octet_length("file_text") > TYPICAL_LINE_BYTES * max_window_rows(
        files.sparkSession
    )
    spread = not files.filter(is_large_file).isEmpty()

    split = col("side")
    column_kinds = (
        _infer_column_kinds(files.join(latest_file_ids, "file_id", "left_semi"), spread)
        .filter((split != "train") | (col("column_name") != LABEL_HEADER))
        .groupBy("delivery_id", "column_name")
        .agg(
            *[
                F.max(when(split == s, col("kind"))).alias(f"{s}_kind")
                for s in LAP_SPLITS
            ]
        )
    )
    train_kind = col("train_kind")
    test_kind = col("test_kind")
    in_both_splits = train_kind.isNotNull() & test_kind.isNotNull()
    column_names_match = bool_and(in_both_splits).over(
        Window.partitionBy("delivery_id")
    )
    issue = (
        when(test_kind.isNull(), "only_train")
        .when(train_kind.isNull(), "only_test")
        .when(column_names_match & (train_kind != test_kind), "kind_differs")
    )
    severity = when(in_both_splits, "warning").otherwise("error")
    return column_kinds.select(
        "delivery_id",
        "column_name",
        issue.alias("issue"),
        severity.alias("severity"),
        train_kind,
        test_kind,
    ).filter(col("issue").isNotNull())
