"""Linear-time byte-level BPE encoding using longest match with backtracking.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*: running BPE on just that pair's bytes reproduces the two tokens. The encoder takes the
longest token at each position, falls back to shorter ones until one is compatible with the previous
token, and backtracks if none is. Dead-end positions are never explored again.

Token IDs are stored as little-endian unsigned 32-bit integers in one binary value per text.
"""

from __future__ import annotations

import base64
import math
import struct
import sys
from collections.abc import Iterator, Sequence
from functools import cache, cached_property, lru_cache
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit
from pyspark.sql.types import BinaryType, StructField, StructType
from tokenizers import Regex, normalizers

from stintwise.llm.columns import quoted_col, sanitize_text
from stintwise.llm.tasks import (
    ArrowCache,
    TransientCacheMixin,
    concat_runs,
    share,
    batch_slices,
)

# Pre-tokenization into contractions, words, numbers, symbols and whitespace, encoded separately.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PAIR_CACHE_SIZE = 1 << 18


@cache
def _newer_unicode_characters() -> str:
    """Return the letters and digits recognized by ``regex`` but not yet by ``tokenizers``."""
    alnum_pattern = r"[\p{L}\p{N}]+"
    alnum_chars = "".join(
        regex.findall(alnum_pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return normalizers.Replace(Regex(alnum_pattern), "").normalize_str(alnum_chars)


class ByteBpe(TransientCacheMixin):
    """Byte-level BPE tokenizer built from a rank file with one base64 token and rank per line.

    Bytes are stored as Latin-1 strings so the Aho-Corasick automaton can match them. The letter and
    digit classes in ``pattern`` follow the Unicode version of the installed ``tokenizers`` package,
    so characters assigned in later versions are treated as symbols.
    """

    def __init__(self, rank_file: bytes, pattern: str = SPLIT_PATTERN):
        lines = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in lines
        }
        self.splitter = regex.compile(pattern)
        self.recent_characters = _newer_unicode_characters()
        if not all(chr(byte) in self.ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for token in self.ranks:
            automaton.add_word(token, token)
        automaton.make_automaton()
        return automaton

    @cached_property
    def _compatible(self):
        return lru_cache(PAIR_CACHE_SIZE)(self._survive_merging)

    @cached_property
    def _memo(self) -> ArrowCache:
        return ArrowCache(
            lambda pieces: [self._packed_ids(piece) for piece in pieces], pa.binary()
        )

    @cached_property
    def _bytes_by_id(self) -> pa.Array:
        tokens = {rank: token.encode("latin-1") for token, rank in self.ranks.items()}
        return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.binary())

    def _survive_merging(self, left: str, right: str) -> bool:
        """Return whether BPE on ``left + right`` yields the same tokens; ``left`` may be empty."""
        parts = list(left + right)
        while len(parts) > 1:
            ranks = [
                self.ranks.get(first + second, math.inf)
                for first, second in pairwise(parts)
            ]
            if (min_rank := min(ranks)) == math.inf:
                break
            idx = ranks.index(min_rank)
            parts[idx : idx + 2] = [parts[idx] + parts[idx + 1]]
        return parts == ([left, right] if left else [right])

    def _backtrack(self, piece: str) -> list[str]:
        # Matches are ordered by end offset, so each position's candidates run shortest to longest.
        candidates: list[list[str]] = [[] for _ in piece]
        for end_idx, token in self._automaton.iter(piece):
            candidates[end_idx + 1 - len(token)].append(token)
        tokens = [""]
        pos = 0
        is_compatible = self._compatible
        while pos < len(piece):
            if not candidates[pos]:
                pos -= len(tokens.pop())
            elif is_compatible(tokens[-1], token := candidates[pos].pop()):
                tokens.append(token)
                pos += len(token)
        return tokens[1:]

    def _packed_ids(self, piece: str) -> bytes:
        piece = piece.encode().decode("latin-1")
        tokens = [piece] if piece in self.ranks else self._backtrack(piece)
        return struct.pack(f"<{len(tokens)}I", *map(self.ranks.__getitem__, tokens))

    def _split(self, texts: pa.Array) -> Iterator[list[str]]:
        """Pre-tokenize each text, matching on a copy with newer Unicode characters masked."""
        placeholder = "\N{REPLACEMENT CHARACTER}"
        masked_texts = pc.replace_substring_regex(
            texts, f"[{placeholder}{self.recent_characters}]", placeholder
        )
        for pair in zip(texts, masked_texts, strict=True):
            text, masked_text = (scalar.as_py() for scalar in pair)
            if text == masked_text:
                yield self.splitter.findall(text, concurrent=False)
            else:
                yield [
                    text[slice(*match.span())]
                    for match in self.splitter.finditer(masked_text)
                ]

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token IDs."""
        pieces = [pa.array(row, pa.string()) for row in self._split(texts)]
        return concat_runs(
            self._memo(pa.concat_arrays(pieces)), [len(row) for row in pieces]
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row's packed token IDs to bytes, or null if any ID is out of vocabulary."""
        ids = [np.frombuffer(row.as_py(), "<u4") for row in packed_ids]
        clipped_ids = np.minimum(np.concatenate(ids), len(self._bytes_by_id) - 1)
        return concat_runs(
            self._bytes_by_id.take(clipped_ids), [len(row) for row in ids]
        )


def encode_texts(
    docs: DataFrame,
    tokenizer: ByteBpe,
    text_column: str = "text",
    keep_columns: Sequence[str] = ("doc_id",),
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each full text without a shuffle; return ``keep_columns`` and packed ``token_ids``.

    No special tokens are added. Null and empty texts yield no IDs, duplicate rows are preserved,
    and other columns are pruned. ``round_trip`` adds ``decoded``, the bytes decoded from the IDs.
    """
    new_columns = ["token_ids", "decoded"] if round_trip else ["token_ids"]
    passthrough = [
        quoted_col(name) for name in keep_columns if name.lower() not in new_columns
    ]
    fields = [
        *docs.select(*passthrough).schema,
        *(StructField(name, BinaryType()) for name in new_columns),
    ]
    shared_tokenizer = share(docs.sparkSession, tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in batch_slices(batch.columns[-1]):
                *columns, texts = batch[row_slice].columns
                columns.append(shared_tokenizer.value.encode(texts))
                if round_trip:
                    columns.append(shared_tokenizer.value.decode(columns[-1]))
                yield pa.record_batch(columns, [field.name for field in fields])

    texts_df = docs.select(*passthrough, sanitize_text(text_column).alias("token_ids"))
    return texts_df.mapInArrow(encode, StructType(fields))


def decode_tokens(
    df: DataFrame, tokenizer: ByteBpe, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace the ``decoded`` column with the bytes decoded from the packed token IDs.

    Null input decodes to empty bytes; out-of-vocabulary IDs yield null.
    """
    shared_tokenizer = share(df.sparkSession, tokenizer)

    @arrow_udf("binary")
    def decode(packed: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                shared_tokenizer.value.decode(packed[part])
                for part in batch_slices(packed)
            ]
        )

    return df.withColumn("decoded", decode(coalesce(quoted_col(ids_column), lit(b""))))
