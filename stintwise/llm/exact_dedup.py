"""Exact deduplication in pure Spark SQL, using an extendible hash index on shared storage.

Each text is keyed by its 64-bit hash. The leading bits of the key select a *directory* slot, which
points to a *bucket*: a key range processed by one task. An oversized bucket is split on its next
bit, and the directory doubles whenever the local depth exceeds the global depth. Splitting cannot
separate duplicates of one text, so a bucket that stays oversized gets overflow *pages*, which are
partitioned independently. Hash collisions are resolved by chaining and comparing the texts' bytes.

Texts are shuffled once. The index folder contains the ``directory`` and ``buckets`` tables.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    octet_length,
    pmod,
    posexplode,
    row_number,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    translate,
    when,
    xxhash64,
)

from stintwise.llm.columns import quoted_col, text_or_empty
from stintwise.session import shuffle_partitions
from stintwise.sources.scratch import materialize, create_scratch_folder

# The directory is broadcast, so it is capped at 2 ** MAX_DEPTH slots.
MAX_DEPTH = 21
BUCKET_BYTES = 128 << 20
ENTRY_BYTES = 64


def fold_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def _normalized_bytes() -> Column:
    return fold_case(text_or_empty("text")).cast("binary")


def _hash_key(bits: int) -> Column:
    return shiftleft(xxhash64(_normalized_bytes()), 64 - bits)


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth).alias("slot")


def split_buckets(slot_loads: DataFrame, capacity: int, max_depth: int) -> DataFrame:
    """Split oversized buckets and return the leaf buckets (``prefix``, ``depth``, ``load``).

    ``slot_loads`` holds the ``load`` of each ``slot`` at ``MAX_DEPTH``. Splits do not depend on
    insertion order, so a single aggregation determines them for all depths.
    """
    prefix = expr(f"shiftright(slot, {MAX_DEPTH} - depth)")
    child_loads = [
        F.sum(when(prefix % 2 == bit, col("load")).otherwise(0)) for bit in (0, 1)
    ]
    return (
        slot_loads.withColumn("depth", explode(sequence(lit(1), lit(max_depth))))
        .groupBy("depth", shiftright(prefix, 1).alias("parent"))
        .agg(F.sum("load").alias("parent_load"), array(*child_loads).alias("halves"))
        .filter((col("parent_load") > capacity) | (col("depth") == 1))
        .select("depth", "parent", posexplode("halves").alias("bit", "load"))
        .filter((col("load") <= capacity) | (col("depth") == max_depth))
        .select((2 * col("parent") + col("bit")).alias("prefix"), "depth", "load")
    )


def _build_directory(entries: DataFrame, bucket_bytes: int) -> tuple[DataFrame, int]:
    """Return the directory (``slot``, ``bucket``, local ``depth``, ``pages``) and global depth."""
    load = F.sum(octet_length(text_or_empty("text")).cast("long") + ENTRY_BYTES)
    slot_loads = materialize(
        entries.groupBy(_directory_slot(MAX_DEPTH)).agg(load.alias("load"))
    )
    total_bytes = slot_loads.agg(F.sum("load")).first()[0] or 1
    # Aim for several buckets per task, even on a small corpus.
    capacity = min(
        bucket_bytes,
        math.ceil(total_bytes / 8 / shuffle_partitions(entries.sparkSession)),
    )
    # Two bits deeper than a uniform split, only duplicates of one text can overflow a bucket.
    max_depth = min(MAX_DEPTH, (total_bytes // capacity).bit_length() + 2)
    buckets = materialize(split_buckets(slot_loads, capacity, max_depth))
    global_depth = buckets.agg(F.max("depth")).first()[0] or 1
    start_slot, end_slot = (
        expr(f"shiftleft(prefix + {step}, {global_depth} - depth)") for step in (0, 1)
    )
    directory = buckets.select(
        explode(sequence(start_slot, end_slot - 1)).alias("slot"),
        start_slot.alias("bucket"),
        "depth",
        greatest(ceil(col("load") / capacity), lit(1)).alias("pages"),
    )
    return directory, global_depth


def _fill_buckets(entries: DataFrame, directory: DataFrame) -> DataFrame:
    """Partition entries by bucket and page, then group identical texts within each hash chain."""
    chain_keys = ["key", "bucket", "page"]
    rank_window = Window.partitionBy(*chain_keys, "content").orderBy(
        desc("id"), "spelling"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # The partition id spreads rows that share an id and, unlike row position, is stable on retry.
    salt = xxhash64("id", spark_partition_id())
    return (
        entries.join(broadcast(directory), "slot")
        .withColumn("page", pmod(salt, "pages"))
        .repartition("bucket", "page")
        .withColumns({"content": _normalized_bytes(), "spelling": xxhash64("text")})
        .select(
            "*",
            F.max("id").over(group_window).alias("keep_id"),
            count("*").over(group_window).alias("group_size"),
            (row_number().over(rank_window) == 1).alias("kept"),
        )
        .withColumn(
            "link",
            dense_rank().over(Window.partitionBy(*chain_keys).orderBy("content")),
        )
        .withColumn("text_sha256", sha2("content", 256))
        # Retain the content only for rows that must be compared across overflow pages.
        .withColumn("content", when(col("kept") & (col("pages") > 1), col("content")))
        .drop("slot", "depth")
    )


def _merge_overflow_pages(buckets: DataFrame) -> DataFrame:
    """Merge duplicate groups across overflow pages by comparing one text per page and group."""
    join_keys = ["key", "page", "link"]
    rank_window = Window.partitionBy("key", "content").orderBy(
        desc("keep_id"), "spelling", "page"
    )
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merged_groups = buckets.filter(col("content").isNotNull()).select(
        *join_keys,
        F.max("keep_id").over(group_window).alias("keep_id"),
        F.sum("group_size").over(group_window).alias("group_size"),
        (row_number().over(rank_window) == 1).alias("best_page"),
    )
    overflow = (
        buckets.filter(col("pages") > 1)
        .drop("keep_id", "group_size")
        .join(merged_groups, join_keys)
        .withColumn("kept", col("kept") & col("best_page"))
    )
    return buckets.filter(col("pages") == 1).unionByName(overflow.drop("best_page"))


def _index(
    df: DataFrame,
    stored_columns: Sequence[str],
    index_dir: str | None,
    bucket_bytes: int,
    key_bits: int,
) -> DataFrame:
    """Index ``id`` and ``text``, and return ``stored_columns`` with each row's duplicate group."""
    spark = df.sparkSession
    output_dir = index_dir or create_scratch_folder(spark)

    def write_and_reload(name: str, table: DataFrame) -> DataFrame:
        table.write.parquet(f"{output_dir}/{name}")
        return spark.read.schema(table.schema).parquet(f"{output_dir}/{name}")

    entries = df.withColumn("key", _hash_key(key_bits))
    directory, depth = _build_directory(entries, bucket_bytes)
    buckets = _fill_buckets(
        entries.select("*", _directory_slot(depth)),
        write_and_reload("directory", directory),
    )
    return _merge_overflow_pages(
        write_and_reload(
            "buckets", buckets.drop(*set(df.columns) - set(stored_columns))
        )
    )


def group_exact_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
    key_bits: int = 64,
) -> DataFrame:
    """Return each row's id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are duplicates if they are byte-identical after :func:`fold_case`; null is treated as
    empty. Exactly one row per group is kept, one with the largest id, even if entire rows are
    duplicated. Null ids rank last. Other columns are not read, and empty input gives empty output.

    ``index_dir`` is a new folder in which to persist the index. Neither ``bucket_bytes`` nor
    ``key_bits`` affects the result; shorter keys only produce longer hash chains.
    """
    texts = docs.select(
        quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
    )
    groups = _index(texts, ["id"], index_dir, bucket_bytes, key_bits)
    return groups.select(
        col("id").alias(id_column), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    index_dir: str | None = None,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return the rows that :func:`group_exact_duplicates` keeps, with all columns unchanged.

    All columns are shuffled with the texts, so this still takes one shuffle and no join back.
    """
    renames = {id_column: "id", text_column: "text"}
    columns = [renames.get(name, f"carried_{i}") for i, name in enumerate(docs.columns)]
    groups = _index(docs.toDF(*columns), columns, index_dir, bucket_bytes, key_bits=64)
    return groups.filter("kept").select(*columns).toDF(*docs.columns)


def find_indexed_duplicates(
    docs: DataFrame,
    index_dir: str,
    text_column: str = "text",
    id_column: str = "doc_id",
    key_bits: int = 64,
) -> DataFrame:
    """Look up a new corpus in an existing index and return each row's id and ``keep_id``.

    ``keep_id`` is null for unseen texts. The index does not store the texts, so they are matched
    by SHA-256.
    """
    read_parquet = docs.sparkSession.read.parquet
    directory = read_parquet(f"{index_dir}/directory")
    depth = directory.agg(F.max("depth")).first()[0] or 1
    join_keys = ["bucket", "key", "text_sha256"]
    indexed = (
        _merge_overflow_pages(read_parquet(f"{index_dir}/buckets"))
        .filter("kept")
        .select(*join_keys, "keep_id")
    )
    return (
        docs.select(
            quoted_col(id_column).alias("id"), quoted_col(text_column).alias("text")
        )
        .select(
            "id",
            _hash_key(key_bits).alias("key"),
            sha2(_normalized_bytes(), 256).alias("text_sha256"),
        )
        .select("*", _directory_slot(depth))
        .join(broadcast(directory), "slot", "left")
        .join(indexed, join_keys, "left")
        .select(col("id").alias(id_column), "keep_id")
    )
