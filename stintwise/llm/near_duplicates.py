"""Near-duplicate detection: DartMinHash LSH finds candidates, and exact comparison verifies them.

1. Every text is sketched. Texts with identical shingles are collapsed into one *node*.
2. Nodes with the same band key share a bucket. Each bucket is assigned to its most central node,
   and the buckets of one such *leader* form a *neighbourhood*, so a text is shuffled about once
   rather than once per band.
3. Each neighbourhood is split into blocks of bounded size, with the leader replicated to all of
   them, and a task merges the similar texts within a block. This fully resolves single-block
   neighbourhoods, and connects a large near-duplicate cluster through its leader in linear time.
4. In larger neighbourhoods, texts outside the largest component must still be compared with the
   other blocks. Those with too many shingles that no neighbour shares are pruned, as they provably
   have no match; the rest are compared block against block.

No candidate pair that shares a band is dropped, no bucket is capped, and the list of pairs is never
materialized.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh3_128_digest

from stintwise.llm.columns import (
    broadcast_if_small,
    replicate_to_tiles,
    quoted_col,
    text_or_empty,
    sanitize_text,
)
from stintwise.llm.components import connected_components, with_component
from stintwise.llm.dart_minhash import band_keys, minhash_signature
from stintwise.llm.shingles import ShingleBlock, weighted_shingles
from stintwise.sources.scratch import materialize
from stintwise.sources.shipping import ship_package

# Bytes added to each text's size when sizing blocks, which bounds the number of texts per block.
TEXT_OVERHEAD = 2048


@dataclass(frozen=True)
class NearDuplicateConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Texts match if their weighted Jaccard similarity is at least ``threshold``, computed over
    shingles of ``shingle_words`` words weighted by count. With the default bands, the false
    negative rate at a similarity of exactly 0.8 is 1 in 17,000. ``block_bytes`` is the target
    amount of text per block.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 6
    block_bytes: int = 512 << 10


def _row_fingerprint(id_column: str, text_column: str) -> Column:
    """Hash the id and text into a join key that works even if the id is null or not unique."""
    return xxhash64(quoted_col(id_column), text_or_empty(text_column))


def _compute_sketch(text: Column, match: NearDuplicateConfig) -> Column:
    @arrow_udf("digest binary, weight long, keys array<long>")
    def sketch_udf(texts: pa.Array) -> pa.Array:
        sketches = []
        for text in texts:
            shingles, weights = weighted_shingles(text.as_py(), match.shingle_words)
            signature = minhash_signature(
                shingles, weights, match.bands * match.band_rows
            )
            digest = xxh3_128_digest(shingles.tobytes() + weights.tobytes())
            sketches.append((digest, weights.sum(), band_keys(signature, match.bands)))
        fields = {
            "digest": pa.binary(),
            "weight": pa.int64(),
            "keys": pa.list_(pa.int64()),
        }
        return pa.array(sketches, pa.struct(fields))

    return sketch_udf(text)


def _candidate_neighbourhoods(nodes: DataFrame) -> DataFrame:
    """Return ``leader``, ``node``, ``weight`` and ``load`` for all nodes that share a bucket."""
    postings = nodes.select("node", explode("keys").alias("key"))
    shared_keys = materialize(postings.groupBy("key").count().filter(col("count") > 1))
    candidates = materialize(
        postings.join(broadcast_if_small(shared_keys), "key")
        .groupBy("node")
        .agg(F.sum("count").alias("centrality"), collect_list("key").alias("keys"))
    )
    collisions = candidates.select("node", "centrality", explode("keys").alias("key"))
    most_central = F.max(struct("centrality", "node"))["node"].alias("leader")
    leaders = materialize(collisions.groupBy("key").agg(most_central))
    members = (
        collisions.join(broadcast_if_small(leaders), "key")
        .select("leader", "node")
        .distinct()
    )
    return materialize(members.join(nodes.select("node", "weight", "load"), "node"))


def _block_index() -> Column:
    return pmod(xxhash64("node", "leader"), "blocks")


def _with_block_count(members: DataFrame, match: NearDuplicateConfig) -> DataFrame:
    """Add ``blocks``, the number of blocks in each row's neighbourhood."""
    block_count = ceil(F.sum("load") / match.block_bytes).alias("blocks")
    multi_block = materialize(
        members.groupBy("leader").agg(block_count).filter(col("blocks") > 1)
    )
    return members.join(broadcast_if_small(multi_block), "leader", "left").fillna(
        {"blocks": 1}
    )


def _link_within_tiles(tiles: DataFrame, match: NearDuplicateConfig) -> DataFrame:
    """Return edges between matching components per ``leader`` and ``tile``, in ``turn`` order."""

    def merge_components(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("turn")
        old_labels = tile["component"].to_numpy()
        block = ShingleBlock(tile["text"].to_pylist(), match.shingle_words)
        new_labels = block.merge_classes(old_labels, match.threshold)
        return pa.table({"node": old_labels, "other": new_labels}).filter(
            old_labels != new_labels
        )

    grouped = tiles.select("leader", "tile", "turn", "component", "text").groupBy(
        "leader", "tile"
    )
    return grouped.applyInArrow(merge_components, "node long, other long")


def _tiles_within_blocks(members: DataFrame) -> DataFrame:
    is_leader = col("node") == col("leader")
    all_blocks = sequence(lit(0), col("blocks") - 1)
    tiles = when(is_leader, all_blocks).otherwise(array(_block_index()))
    return members.withColumn("tile", explode(tiles)).withColumns(
        {"turn": ~is_leader, "component": col("node")}
    )


def _unique_shingle_weights(
    members: DataFrame, match: NearDuplicateConfig
) -> DataFrame:
    """Sum, per ``leader`` and ``node``, the weight of shingles that no neighbour shares.

    Each block emits its distinct shingles, partitioned by hash into as many shards as there are
    blocks.
    """

    def shard_shingles(block: pa.Table) -> pa.Table:
        shingles = ShingleBlock(block["text"].to_pylist(), match.shingle_words)
        text_indices, weights = shingles.sole_holders()
        scaled_hashes = (shingles.distinct >> np.uint64(33)).view(np.int64) * block[
            "blocks"
        ][0].as_py()
        shards, starts = np.unique(scaled_hashes >> 31, return_index=True)
        fields = (
            shingles.distinct.view(np.int64),
            block["node"].to_numpy()[text_indices],
            weights,
        )
        entries = pa.StructArray.from_arrays(fields, ["shingle", "node", "private"])
        shard_entries = pa.ListArray.from_arrays(
            np.append(starts, len(entries)), entries
        )
        leaders = pa.repeat(block["leader"][0], len(shards))
        return pa.table({"leader": leaders, "shard": shards, "entries": shard_entries})

    def sum_unique_weights(shard: pa.Table) -> pa.Table:
        entries = pa.Table.from_struct_array(
            shard["entries"].combine_chunks().flatten()
        )
        shingles = entries["shingle"].to_numpy()
        _, first_indices, block_counts = np.unique(
            shingles, return_index=True, return_counts=True
        )
        unique_entries = entries.take(first_indices[block_counts == 1])
        nodes, node_indices = np.unique(
            unique_entries["node"].to_numpy(), return_inverse=True
        )
        unique_weights = np.bincount(
            node_indices, unique_entries["private"].to_numpy()
        ).astype(np.int64)
        leaders = pa.repeat(shard["leader"][0], len(nodes))
        return pa.table({"leader": leaders, "node": nodes, "private": unique_weights})

    entries_type = "array<struct<shingle:long,node:long,private:long>>"
    return (
        members.select(
            "leader", "node", "text", "blocks", _block_index().alias("block")
        )
        .groupBy("leader", "block")
        .applyInArrow(
            shard_shingles, f"leader long, shard long, entries {entries_type}"
        )
        .groupBy("leader", "shard")
        .applyInArrow(sum_unique_weights, "leader long, node long, private long")
        .groupBy("leader", "node")
        .agg(F.sum("private").alias("private"))
    )


def _tiles_across_blocks(
    members: DataFrame, components: DataFrame, match: NearDuplicateConfig
) -> DataFrame:
    """Build tiles that cover every remaining candidate pair from different components.

    Texts outside the largest component fill the first blocks, and only those blocks are compared
    with the others.
    """
    max_similarity = (col("weight") - zeroifnull("private")) / col("weight")
    candidates = materialize(
        with_component(members.drop("text", "blocks"), components)
        .join(_unique_shingle_weights(members, match), ["leader", "node"], "left")
        .filter(max_similarity >= match.threshold)
    )
    largest = F.max(struct("load", "component"))
    layouts = materialize(
        candidates.groupBy("leader", "component")
        .agg(F.sum("load").alias("load"))
        .groupBy("leader")
        .agg(
            largest["component"].alias("main"),
            ceil(largest["load"] / match.block_bytes).alias("inside"),
            ceil((F.sum("load") - largest["load"]) / match.block_bytes).alias(
                "outside"
            ),
        )
        .filter(col("outside") > 0)
    )
    with_layout = (
        candidates.join(broadcast_if_small(layouts), "leader")
        .join(members.select("leader", "node", "text"), ["leader", "node"])
        .withColumn("turn", col("component") == col("main"))
    )
    return replicate_to_tiles(
        with_layout, is_inside=col("turn"), draw=xxhash64("node", "leader")
    )


def _node_components(
    nodes: DataFrame, texts: DataFrame, match: NearDuplicateConfig
) -> DataFrame:
    candidates = materialize(_with_block_count(_candidate_neighbourhoods(nodes), match))
    members = materialize(
        texts.join(broadcast_if_small(candidates), "node")
        .withColumn("text", sanitize_text("text"))
        .distinct()
    )
    components = connected_components(
        _link_within_tiles(_tiles_within_blocks(members), match)
    )
    multi_block = members.filter(col("blocks") > 1)
    if multi_block.isEmpty():
        return components
    cross_block_edges = materialize(
        _link_within_tiles(_tiles_across_blocks(multi_block, components, match), match)
    )
    if cross_block_edges.isEmpty():
        return components
    return connected_components(
        cross_block_edges.union(components.select("node", "component"))
    )


def _assign_duplicate_classes(
    docs: DataFrame, text_column: str, id_column: str, match: NearDuplicateConfig
) -> DataFrame:
    ship_package(docs.sparkSession)
    fingerprint = _row_fingerprint(id_column, text_column)
    # Cap the load so at least eight texts fit in a block; otherwise long texts would rarely share one.
    size_bytes = octet_length(text_or_empty(text_column)).cast("long") + TEXT_OVERHEAD
    rows = materialize(
        docs.select(
            quoted_col(id_column).alias("id"),
            fingerprint.alias("handle"),
            least(size_bytes, lit(match.block_bytes // 8)).alias("load"),
            _compute_sketch(sanitize_text(text_column), match).alias("sketch"),
        ).select("id", "handle", "load", "sketch.*")
    )
    nodes = materialize(
        rows.groupBy("digest", "weight", "keys").agg(
            F.min("handle").alias("node"), F.max("load").alias("load")
        )
    )
    texts = docs.select(
        fingerprint.alias("node"), quoted_col(text_column).alias("text")
    )
    labeled_nodes = with_component(
        nodes.select("digest", "node"), _node_components(nodes, texts, match)
    )
    rows = materialize(
        rows.join(labeled_nodes, "digest").select("id", "handle", "component")
    )
    representative = F.min(struct(col("id").isNull().alias("nameless"), "id", "handle"))
    classes = materialize(
        rows.groupBy("component").agg(
            representative.alias("first"), count("*").alias("class_size")
        )
    )
    return rows.join(classes, "component").select(
        "id",
        "handle",
        col("first.id").alias("class_id"),
        "class_size",
        (col("handle") == col("first.handle")).alias("kept"),
    )


def group_near_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    match: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Return each row's id, ``class_id``, ``class_size`` and ``kept``.

    A class is a connected component of whole-text matches. Its ``class_id`` is its smallest id,
    and that row is kept; null ids sort last. Null, empty and blank texts form one class.
    Duplicate rows count towards the size and get the same result. Other columns are not read, and
    empty input gives empty output.
    """
    classes = _assign_duplicate_classes(docs, text_column, id_column, match)
    return classes.select(col("id").alias(id_column), "class_id", "class_size", "kept")


def drop_near_duplicates(
    docs: DataFrame,
    text_column: str = "text",
    id_column: str = "doc_id",
    match: NearDuplicateConfig = NearDuplicateConfig(),
) -> DataFrame:
    """Return exactly one row per :func:`group_near_duplicates` class, with all its columns."""
    classes = _assign_duplicate_classes(docs, text_column, id_column, match)
    duplicates = materialize(
        classes.filter("class_size > 1").select("handle", "kept").distinct()
    )
    rows = docs.select(
        struct("*").alias("row"),
        _row_fingerprint(id_column, text_column).alias("handle"),
    )
    flagged = rows.join(broadcast_if_small(duplicates), "handle", "left")
    representatives = flagged.filter("kept").dropDuplicates(["handle"])
    return (
        flagged.filter(col("kept").isNull())
        .unionByName(representatives)
        .select("row.*")
    )
