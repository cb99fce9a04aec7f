"""Pack tokenized documents into training sequences with minimal padding."""

from __future__ import annotations

import math
import os
import struct
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    when,
    xxhash64,
    zeroifnull,
)
from tokenizers import Tokenizer

from stintwise.llm.bin_search import pack_lengths
from stintwise.llm.columns import broadcast_if_small, quoted_col, sanitize_text
from stintwise.llm.tasks import (
    ArrowCache,
    TransientCacheMixin,
    concat_runs,
    share,
    batch_slices,
)
from stintwise.sources.scratch import materialize
from stintwise.sources.shipping import ship_package

SEQUENCE_TOKENS = 4096
SHARD_PIECES = 16_384
ID_BYTES = 4


class DocumentTokenizer(TransientCacheMixin):
    """Encodes texts as packed little-endian uint32 token ids, using a ``tokenizers`` file.

    If the tokenizer discards whitespace, a text's ids are the concatenation of its words' ids, so
    each distinct word is encoded once and cached.
    """

    def __init__(self, tokenizer_file: bytes):
        self.tokenizer = Tokenizer.from_buffer(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]
        words = ["of", "the", "It", "'s", "1", "2", "...", "!", "e", "́", *added_tokens]
        probes = [space + space.join(words) + 2 * space for space in " \t\n\v\f\r"]
        encoded_by_word = [
            b"".join(self._encode_each(probe.split())) for probe in probes
        ]
        self.drops_white_space = encoded_by_word == self._encode_each(probes)

    def _encode_each(self, texts: list[str]) -> list[bytes]:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [
            struct.pack(f"<{len(encoding)}I", *encoding.ids) for encoding in encodings
        ]

    @cached_property
    def _memo(self) -> ArrowCache:
        return ArrowCache(self._encode_each, pa.binary())

    def encode(self, texts: pa.Array) -> list[bytes]:
        if not self.drops_white_space:
            return [self._encode_each([text.as_py()])[0] for text in texts]
        words = pc.ascii_split_whitespace(texts.cast(pa.string()))
        return concat_runs(
            self._memo(words.flatten()), words.value_lengths()
        ).to_pylist()


def split_into_pieces(
    docs: DataFrame,
    tokenizer: DocumentTokenizer,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    text_column: str = "text",
    id_column: str = "doc_id",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns the id, ``piece``, ``start``, ``length`` and packed ``token_ids`` of each piece.
    ``end_id`` is appended to every document, so a null or empty text has one token. Only documents
    longer than ``capacity`` are split, and all their pieces but the last are full. Every row is a
    document, including duplicate rows and rows with a null id. Other columns are not read.
    """
    shared_tokenizer = share(docs.sparkSession, tokenizer)
    end_token = struct.pack("<I", end_id)
    piece_bytes = capacity * ID_BYTES

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Each task has one core, so tokenizer threads would only add memory overhead.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        for sub_batch in (
            batch[row_slice]
            for batch in batches
            for row_slice in batch_slices(batch["text"])
        ):
            documents = (
                ids + end_token
                for ids in shared_tokenizer.value.encode(sub_batch["text"])
            )
            pieces = (
                (row_index, start // piece_bytes, ids[start : start + piece_bytes])
                for row_index, ids in enumerate(documents)
                for start in range(0, len(ids), piece_bytes)
            )
            row_indices, piece_indices, ids = map(pa.array, zip(*pieces, strict=True))
            yield pa.record_batch(
                {
                    "id": sub_batch["id"].take(row_indices),
                    "piece": piece_indices,
                    "ids": ids,
                }
            )

    texts = docs.select(
        quoted_col(id_column).alias("id"), sanitize_text(text_column).alias("text")
    )
    return texts.mapInArrow(
        tokenize_and_split, f"id {texts.dtypes[0][1]}, piece long, ids binary"
    ).select(
        col("id").alias(id_column),
        col("piece").cast("int"),
        (col("piece") * capacity).alias("start"),
        (length("ids") / ID_BYTES).cast("long").alias("length"),
        col("ids").alias("token_ids"),
    )


def _assign_shards(
    hashed_pieces: DataFrame, num_shards: int, shard_pieces: int
) -> DataFrame:
    """Assign a ``shard`` by each piece's hash (``number``), or by its ``row`` id for hot keys."""
    key_counts = hashed_pieces.groupBy("number").agg(count("*").alias("repeats"))
    hot_keys = materialize(
        key_counts.filter(col("repeats") > math.ceil(shard_pieces / 16))
    )
    shard_key = when(col("repeats").isNull(), col("number")).otherwise(xxhash64("row"))
    flagged = hashed_pieces.join(broadcast_if_small(hot_keys), "number", "left")
    return flagged.select(
        "piece", "length", "number", pmod(shard_key, lit(num_shards)).alias("shard")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int = SEQUENCE_TOKENS, shard_pieces: int = SHARD_PIECES
) -> DataFrame:
    """Bin-pack pieces by ``length``, adding or replacing ``sequence_id`` and ``offset``.

    Within a sequence, pieces are contiguous from offset 0. Pieces are hash-partitioned into shards
    of about ``shard_pieces``, and each shard is packed by one task using
    :mod:`stintwise.llm.bin_search`. A shard has the same length distribution as the whole corpus,
    so sharding wastes about half a sequence per shard. Duplicate rows are each packed. Those
    frequent enough to skew a shard are spread over all shards, and only then does the result depend
    on the input partitioning. Rows whose length is null or outside 1 to ``capacity`` get nulls.
    """
    ship_package(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    hashed_pieces = materialize(
        pieces.select(
            F.struct("*").alias("piece"),
            col("length").cast("long").alias("length"),
            xxhash64("*").alias("number"),
            monotonically_increasing_id().alias("row"),
        )
    )
    num_shards = max(1, math.ceil(hashed_pieces.count() / shard_pieces))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("number")
        bins = pack_lengths(shard["length"].to_numpy(), capacity)
        order = np.argsort(bins, kind="stable")
        shard, bins = shard.take(order), bins[order]
        starts = np.cumsum(shard["length"]) - shard["length"].to_numpy()
        return pa.table(
            {
                "piece": shard["piece"],
                "sequence_id": bins * num_shards + shard["shard"][0].as_py(),
                "offset": starts - starts[bins.searchsorted(bins)],
            }
        )

    has_valid_length = zeroifnull("length").between(1, capacity)
    null_long = lit(None).cast("long")
    invalid = hashed_pieces.filter(~has_valid_length).select(
        "piece", null_long.alias("sequence_id"), null_long.alias("offset")
    )
    sharded = _assign_shards(
        hashed_pieces.filter(has_valid_length), num_shards, shard_pieces
    )
    # An explicit partition count stops Spark from coalescing shards that are small but slow to pack.
    by_shard = sharded.repartition(num_shards, "shard").groupBy("shard")
    packed = by_shard.applyInArrow(pack_shard, invalid.schema)
    return packed.unionByName(invalid).select("piece.*", "sequence_id", "offset")


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``token_ids``, ``n_tokens`` and piece ``offsets``."""
    sorted_pieces = sort_array(collect_list(F.struct("offset", "token_ids")))
    return (
        packed_pieces.dropna(subset="sequence_id")
        .groupBy("sequence_id")
        .agg(
            aggregate(
                sorted_pieces["token_ids"], lit(b""), lambda acc, ids: concat(acc, ids)
            ).alias("token_ids"),
            F.sum("length").alias("n_tokens"),
            sorted_pieces["offset"].alias("offsets"),
        )
    )
